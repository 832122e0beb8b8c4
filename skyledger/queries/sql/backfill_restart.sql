WITH runs(first_run, last_run) AS (VALUES (DATE '2024-01-01', DATE '2024-01-07')),
documents AS $fetched,
slices AS (SELECT station_id, ingestion_date, count(*) AS row_count FROM $raw_after_load GROUP BY ALL)
SELECT station_id, ingestion_date AS target_date, run_date AS source_run_date, coalesce(row_count, 0) AS row_count
FROM (SELECT DISTINCT station_id, target_date AS ingestion_date FROM $planned)
LEFT JOIN documents USING (station_id, ingestion_date)
LEFT JOIN slices USING (station_id, ingestion_date)
