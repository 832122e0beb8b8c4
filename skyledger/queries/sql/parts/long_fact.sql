-- The long fact of documents.
SELECT
    md5(
        station_id
        || '-' || coalesce(observation_date::VARCHAR, '_dbt_utils_surrogate_key_null_')
        || '-' || coalesce(datatype, '_dbt_utils_surrogate_key_null_')
    ) AS observation_key,
    md5(observation_date::VARCHAR) AS date_key,
    md5(station_id) AS station_key,
    datatype,
    value
FROM $lake_readings
