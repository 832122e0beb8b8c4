WITH runs(first_run, last_run) AS (VALUES (DATE '2024-01-01', DATE '2024-01-07')), documents AS $lake_after_runs
SELECT * FROM $long_fact
