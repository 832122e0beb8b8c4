WITH documents AS (
    FROM bronze_objects WHERE ingestion_date = DATE '2024-01-09' AND station_id IN (SELECT station_id FROM station_list)
)
SELECT * REPLACE (value::DOUBLE AS value) FROM $raw_after_load
