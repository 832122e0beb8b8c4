-- The calendar over the dates in staging.
SELECT
    md5(date_day::VARCHAR) AS date_key,
    date_day,
    year(date_day) AS year,
    month(date_day) AS month,
    day(date_day) AS day_of_month,
    dayofweek(date_day) AS day_of_week,
    dayname(date_day) AS day_name,
    monthname(date_day) AS month_name
FROM (
    SELECT unnest(generate_series(min(observation_date), max(observation_date) + 1, INTERVAL 1 DAY))::DATE AS date_day
    FROM staging
)
