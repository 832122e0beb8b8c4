-- The documents that the daily runs in the one-row table runs (first_run, last_run) land.
SELECT station_id, target_date AS ingestion_date, body, run_date, attempt, len(records) AS record_count
FROM $requests, runs
WHERE succeeded
    AND attempt BETWEEN 1 AND 3
    AND run_date BETWEEN first_run AND last_run
    AND target_date BETWEEN run_date - 3 AND run_date
    AND station_id IN (SELECT station_id FROM station_list)
QUALIFY row_number() OVER (PARTITION BY station_id, target_date ORDER BY run_date DESC, attempt) = 1
