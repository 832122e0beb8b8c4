WITH runs(first_run, last_run) AS (VALUES (DATE '2024-01-10', DATE '2024-01-10'))
SELECT
    p.station_id,
    target_date,
    CASE WHEN attempt IS NULL THEN 'failed' ELSE 'landed' END AS outcome,
    coalesce(attempt, 3)::BIGINT AS attempts,
    'raw/station_id=' || f.station_id || '/ingestion_date=' || ingestion_date || '/observations.json' AS object_key,
    record_count
FROM $planned p
LEFT JOIN $fetched f ON p.station_id = f.station_id AND target_date = ingestion_date
