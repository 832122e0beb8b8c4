-- The checks that both stars share, by layer, over staging and fact.
WITH stations AS (
    SELECT DISTINCT md5(coalesce(station_id, '_dbt_utils_surrogate_key_null_')) AS station_key, station_id FROM staging
),
calendar AS (
    SELECT md5(stamp::DATE::VARCHAR) AS date_key, stamp::DATE AS date_day
    FROM (
        SELECT unnest(generate_series(min(observation_date), max(observation_date) + 1, INTERVAL 1 DAY)) AS stamp
        FROM staging
    )
),
cells(model, column_name, content) AS (
    SELECT 'stg_observations', 'station_id', station_id FROM staging
    UNION ALL SELECT 'stg_observations', 'observation_date', observation_date::VARCHAR FROM staging
    UNION ALL SELECT 'stg_observations', 'datatype', datatype FROM staging
    UNION ALL
    SELECT 'stg_observations', 'grain', json_array(station_id, observation_date, datatype)::VARCHAR FROM staging
    UNION ALL SELECT 'dim_station', 'station_key', station_key FROM stations
    UNION ALL SELECT 'dim_station', 'station_id', station_id FROM stations
    UNION ALL SELECT 'dim_date', 'date_key', date_key FROM calendar
    UNION ALL SELECT 'dim_date', 'date_day', date_day::VARCHAR FROM calendar
    UNION ALL SELECT 'fct_observations', 'observation_key', observation_key FROM fact
    UNION ALL SELECT 'fct_observations', 'station_key', station_key FROM fact
    UNION ALL SELECT 'fct_observations', 'date_key', date_key FROM fact
),
suite(layer, model, column_name, check_names) AS (
    VALUES
        (2, 'stg_observations', 'station_id', ['not_null']),
        (2, 'stg_observations', 'observation_date', ['not_null']),
        (2, 'stg_observations', 'datatype', ['not_null', 'accepted_values']),
        (2, 'stg_observations', 'grain', ['unique_combination']),
        (3, 'dim_station', 'station_key', ['unique', 'not_null']),
        (3, 'dim_station', 'station_id', ['unique', 'not_null']),
        (3, 'dim_date', 'date_key', ['unique', 'not_null']),
        (3, 'dim_date', 'date_day', ['unique', 'not_null']),
        (4, 'fct_observations', 'observation_key', ['unique', 'not_null']),
        (4, 'fct_observations', 'station_key', ['not_null', 'relationships']),
        (4, 'fct_observations', 'date_key', ['not_null', 'relationships'])
),
counted AS (
    SELECT *, bool_or(model LIKE 'dim%') OVER (PARTITION BY column_name, content) AS has_parent
    FROM (SELECT model, column_name, content, count(*) AS copies FROM cells GROUP BY ALL)
)
SELECT
    layer,
    model,
    check_name,
    column_name,
    coalesce(sum(CASE
        WHEN content IS NULL THEN CASE WHEN check_name = 'not_null' THEN copies END
        WHEN check_name LIKE 'unique%' AND copies > 1 THEN 1
        WHEN check_name = 'accepted_values' AND content NOT IN ('TMAX', 'TMIN', 'PRCP', 'SNOW') THEN 1
        WHEN check_name = 'relationships' AND NOT has_parent THEN copies
    END), 0)::BIGINT AS failures
FROM (SELECT *, unnest(check_names) AS check_name FROM suite)
LEFT JOIN counted USING (model, column_name)
GROUP BY layer, model, check_name, column_name
