SELECT DISTINCT md5(coalesce(station_id, '_dbt_utils_surrogate_key_null_')) AS station_key, station_id FROM $staged_raw
