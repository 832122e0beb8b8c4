SELECT
    station_id,
    observation_date,
    datatype,
    count(*) AS row_count,
    count(DISTINCT value) AS value_count,
    count(DISTINCT ingestion_date) AS load_count
FROM raw_observations
GROUP BY ALL
HAVING count(*) > 1
