WITH raw AS (SELECT * REPLACE (value::DOUBLE AS value) FROM raw_observations)
SELECT 'station_id' AS column_name, * FROM raw WHERE station_id IS NULL
UNION ALL SELECT 'observation_date', * FROM raw WHERE observation_date IS NULL
UNION ALL SELECT 'ingestion_date', * FROM raw WHERE ingestion_date IS NULL
