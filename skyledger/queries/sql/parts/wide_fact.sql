-- The wide fact of source_rows.
SELECT
    md5(
        coalesce(station_id, '_dbt_utils_surrogate_key_null_')
        || '-' || coalesce(observation_date::VARCHAR, '_dbt_utils_surrogate_key_null_')
    ) AS observation_key,
    md5(station_id) AS station_key,
    md5(observation_date::VARCHAR) AS date_key,
    *
FROM $station_days
