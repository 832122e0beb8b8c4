WITH objects AS $parsed_lake,
slices AS (SELECT station_id, ingestion_date, count(*) AS row_count FROM raw_observations GROUP BY ALL),
dates AS (SELECT ingestion_date, count(*) AS row_count FROM raw_observations GROUP BY ALL)
SELECT
    ingestion_date,
    count(*) AS object_count,
    count(*) FILTER (records IS NULL) AS malformed_count,
    count(*) FILTER (len(records) = 0) AS empty_count,
    coalesce(sum(len(records)), 0)::BIGINT AS record_count,
    (SELECT count(DISTINCT station_id) FROM station_list)
        - count(*) FILTER (station_id IN (SELECT station_id FROM station_list)) AS missing_count,
    coalesce(max(dates.row_count), 0) AS raw_row_count,
    count(*) FILTER (len(records) <> coalesce(slices.row_count, 0)) AS mismatch_count
FROM objects
LEFT JOIN slices USING (station_id, ingestion_date)
LEFT JOIN dates USING (ingestion_date)
GROUP BY ingestion_date
