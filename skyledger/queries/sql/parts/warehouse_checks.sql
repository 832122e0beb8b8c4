WITH source_rows AS (FROM raw_observations), staging AS $staged, fact AS $wide_fact
SELECT * FROM $star_checks
UNION ALL
SELECT 1, 'raw_observations', 'not_null', 'station_id', count(*) - count(station_id) FROM source_rows
UNION ALL
SELECT 1, 'raw_observations', 'not_null', 'observation_date', count(*) - count(observation_date) FROM source_rows
UNION ALL
SELECT 1, 'raw_observations', 'not_null', 'ingestion_date', count(*) - count(ingestion_date) FROM source_rows
UNION ALL SELECT 2, 'stg_observations', 'not_null', 'reading_value', count(*) - count(reading_value) FROM staging
