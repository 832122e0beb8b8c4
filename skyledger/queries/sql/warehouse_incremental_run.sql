-- A full rebuild after the load, which the incremental run must equal.
WITH runs(first_run, last_run) AS (VALUES (DATE '2024-01-10', DATE '2024-01-10')),
documents AS $fetched,
source_rows AS $raw_after_load
SELECT * FROM $wide_fact
