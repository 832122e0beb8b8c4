WITH earlier AS (
    WITH source_rows AS (FROM $complete_rows WHERE ingestion_date <= DATE '2023-12-31')
    SELECT * FROM $station_days
),
later AS (WITH source_rows AS $complete_rows SELECT * FROM $station_days)
SELECT
    station_id,
    observation_date,
    CASE
        WHEN earlier.station_id IS NULL THEN 'insert'
        WHEN later.station_id IS NULL THEN 'delete'
        ELSE 'update'
    END AS action,
    later.temp_max_c,
    later.temp_min_c,
    later.precipitation_mm,
    later.snowfall_mm
FROM earlier
FULL JOIN later USING (station_id, observation_date)
WHERE earlier IS DISTINCT FROM later
