WITH requests AS (FROM $requests WHERE attempt BETWEEN 1 AND 3),
fetches AS (
    SELECT run_date, min(attempt) FILTER (succeeded) AS success FROM requests GROUP BY station_id, run_date, target_date
)
SELECT *
FROM (
    SELECT
        run_date,
        count(*) AS fetch_count,
        count(*) FILTER (success = 1) AS first_try_count,
        count(*) FILTER (success > 1) AS recovered_count,
        count(*) FILTER (success IS NULL) AS failed_count
    FROM fetches
    GROUP BY run_date
)
JOIN (
    SELECT
        run_date,
        count(*) AS request_count,
        count(*) FILTER (status IS NULL) AS timeout_count,
        list(elapsed_ms ORDER BY elapsed_ms)[(95 * count(*) + 99) // 100]::BIGINT AS p95_elapsed_ms
    FROM requests
    GROUP BY run_date
) USING (run_date)
