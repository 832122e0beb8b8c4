WITH past AS (
    WITH source_rows AS (FROM $complete_rows WHERE ingestion_date <= DATE '2023-09-30')
    SELECT * FROM $staged
),
present AS (WITH source_rows AS $complete_rows SELECT * FROM $staged)
SELECT
    station_id,
    observation_date,
    datatype,
    past.reading_value::DOUBLE AS value_then,
    past.ingestion_date AS loaded_on,
    present.reading_value::DOUBLE AS value_now
FROM past
LEFT JOIN present USING (station_id, observation_date, datatype)
