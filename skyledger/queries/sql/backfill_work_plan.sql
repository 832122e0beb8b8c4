WITH runs(first_run, last_run) AS (VALUES (DATE '2024-01-01', DATE '2024-01-07'))
SELECT
    p.station_id,
    target_date,
    min(run_date) AS first_run_date,
    max(run_date) AS last_run_date,
    count(*) AS run_count,
    'raw/station_id=' || p.station_id || '/ingestion_date=' || target_date || '/observations.json' AS object_key,
    count(b.station_id) > 0 AS is_landed
FROM $planned p
LEFT JOIN bronze_objects b ON p.station_id = b.station_id AND target_date = ingestion_date
GROUP BY p.station_id, target_date
