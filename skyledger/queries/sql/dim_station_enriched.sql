SELECT
    md5(station_id) AS station_key,
    station_id,
    record_id IS NOT NULL AS has_metadata,
    name,
    country,
    latitude,
    longitude,
    elevation_m,
    min(observation_date) AS first_date,
    max(observation_date) AS last_date,
    count(*) AS reading_count
FROM $clean
LEFT JOIN $current_records USING (station_id)
GROUP BY ALL
