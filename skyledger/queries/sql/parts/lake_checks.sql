WITH documents AS (FROM bronze_objects), staging AS $lake_readings, fact AS $long_fact
SELECT * FROM $star_checks
UNION ALL SELECT 2, 'stg_observations', 'not_null', 'value', count(*) - count(value) FROM staging
