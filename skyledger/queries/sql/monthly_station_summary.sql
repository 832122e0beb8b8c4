SELECT
    station_id,
    date_trunc('month', observation_date)::DATE AS month_start,
    count(DISTINCT observation_date) AS days_reported,
    days_reported / day(last_day(min(observation_date))) AS completeness,
    avg(value) FILTER (datatype = 'TMAX') AS mean_temp_max_c,
    (max(value) FILTER (datatype = 'TMAX'))::DOUBLE AS highest_temp_c,
    avg(value) FILTER (datatype = 'TMIN') AS mean_temp_min_c,
    (min(value) FILTER (datatype = 'TMIN'))::DOUBLE AS lowest_temp_c,
    (sum(value) FILTER (datatype = 'PRCP'))::DOUBLE AS precipitation_mm,
    (sum(value) FILTER (datatype = 'SNOW'))::DOUBLE AS snowfall_mm,
    count(*) FILTER (datatype = 'PRCP' AND value >= 1) AS wet_days
FROM $clean
GROUP BY station_id, month_start
