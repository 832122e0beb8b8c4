SELECT
    ingestion_date,
    count(*) AS row_count,
    count(*) FILTER (station_id IS NULL OR observation_date IS NULL OR datatype IS NULL) AS null_key_count,
    count(*) FILTER (value IS NULL) AS null_value_count,
    count(*) FILTER (datatype NOT IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')) AS unaccepted_count,
    count(*) FILTER (datatype IN ('TMAX', 'TMIN') AND abs(value) > 700) AS out_of_range_count,
    count(*) - count(DISTINCT (station_id, observation_date, datatype, value)) AS repeat_count
FROM raw_observations
GROUP BY ingestion_date
