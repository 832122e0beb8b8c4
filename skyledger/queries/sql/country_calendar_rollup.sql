WITH readings AS (
    SELECT
        c.*, coalesce(country, 'unknown') AS country, year(observation_date) AS year, month(observation_date) AS month
    FROM $clean c
    LEFT JOIN $current_records USING (station_id)
)
SELECT
    CASE grouping(country, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'total' END
        AS level,
    country,
    year,
    month,
    count(DISTINCT station_id) AS station_count,
    count(DISTINCT (station_id, observation_date)) AS station_days,
    avg(value) FILTER (datatype = 'TMAX') AS mean_temp_max_c,
    avg(value) FILTER (datatype = 'PRCP') AS mean_precipitation_mm
FROM readings
GROUP BY ROLLUP (country, year, month)
HAVING count(*) > 0
