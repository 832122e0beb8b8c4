WITH documents AS (FROM bronze_objects WHERE last_modified > TIMESTAMP '2024-01-08 00:00:00'),
earlier AS (SELECT station_id, ingestion_date, count(*) AS row_count FROM raw_observations GROUP BY ALL),
later AS (
    SELECT station_id, ingestion_date, count(*) AS row_count, sum(value) AS value_sum FROM $loaded_rows GROUP BY ALL
)
SELECT
    station_id,
    ingestion_date,
    coalesce(earlier.row_count, 0) AS rows_before,
    coalesce(later.row_count, 0) AS rows_after,
    value_sum::DOUBLE AS value_sum
FROM $parsed
LEFT JOIN earlier USING (station_id, ingestion_date)
LEFT JOIN later USING (station_id, ingestion_date)
WHERE records IS NOT NULL
