SELECT
    s.station_id,
    max(observation_date) AS last_observation_date,
    max(ingestion_date) AS last_ingestion_date,
    DATE '2024-01-10' - max(observation_date) AS days_behind,
    CASE WHEN days_behind IS NULL THEN 'never' WHEN days_behind <= 3 THEN 'fresh' ELSE 'stale' END AS status
FROM station_list s
LEFT JOIN (
    FROM raw_observations
    WHERE value IS NOT NULL AND observation_date <= DATE '2024-01-10' AND ingestion_date <= DATE '2024-01-10'
) r ON s.station_id = r.station_id
GROUP BY s.station_id
