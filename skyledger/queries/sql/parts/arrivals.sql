SELECT *, lag(value) OVER (PARTITION BY station_id, observation_date, datatype ORDER BY ingestion_date) AS previous
FROM (
    SELECT station_id, observation_date, datatype, ingestion_date, max(value) AS value
    FROM $complete_rows
    GROUP BY ALL
)
