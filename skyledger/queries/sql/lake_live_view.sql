WITH landed AS (
    SELECT station_id, target_date AS ingestion_date, arg_min(body, attempt) AS body
    FROM $requests
    WHERE succeeded AND attempt BETWEEN 1 AND 3 AND run_date = DATE '2024-01-10'
    GROUP BY ALL
),
published AS (WITH documents AS (FROM bronze_objects WHERE ingestion_date < DATE '2024-01-09') FROM $lake_readings),
added AS (WITH documents AS (FROM bronze_objects) FROM $lake_readings),
replaced AS (
    WITH documents AS (
        SELECT station_id, ingestion_date, coalesce(landed.body, stored.body) AS body
        FROM bronze_objects stored
        FULL JOIN landed USING (station_id, ingestion_date)
    )
    FROM $lake_readings
)
SELECT
    stage,
    observation_date,
    datatype,
    count(*) AS reading_count,
    count(DISTINCT station_id) AS station_count,
    fsum(value) AS value_sum
FROM (
    SELECT 'published' AS stage, * FROM published
    UNION ALL SELECT 'added', * FROM added
    UNION ALL SELECT 'replaced', * FROM replaced
)
GROUP BY ALL
