WITH source_rows AS (
    FROM raw_observations
    WHERE station_id IS NOT NULL AND observation_date IS NOT NULL AND ingestion_date IS NOT NULL
        AND datatype IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
),
staging AS $staged
SELECT 'accepted' AS table_name, count(*) AS row_count FROM source_rows
UNION ALL SELECT 'quarantine', count(*) FROM (FROM raw_observations EXCEPT ALL FROM source_rows)
UNION ALL SELECT 'stg_observations', count(*) FROM staging
UNION ALL SELECT 'dim_station', count(DISTINCT station_id) FROM staging
UNION ALL SELECT 'dim_date', count(*) FROM $calendar
UNION ALL SELECT 'fct_observations', count(*) FROM $station_days
