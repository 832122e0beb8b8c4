WITH clean AS $clean,
pairs AS (
    SELECT d.*, datatype, value, d.observation_date - r.observation_date AS age
    FROM (SELECT DISTINCT station_id, observation_date FROM clean) d
    JOIN clean r
        ON d.station_id = r.station_id AND r.observation_date BETWEEN d.observation_date - 29 AND d.observation_date
)
SELECT
    station_id,
    observation_date,
    avg(value) FILTER (datatype = 'TMAX' AND age <= 6) AS mean_temp_max_7d,
    (sum(value) FILTER (datatype = 'PRCP'))::DOUBLE AS precipitation_30d,
    count(*) FILTER (datatype = 'PRCP') AS precipitation_days_30d,
    (max(value) FILTER (datatype = 'TMAX' AND age = 0) - max(value) FILTER (datatype = 'TMAX' AND age = 1))::DOUBLE
        AS temp_max_change
FROM pairs
GROUP BY ALL
