-- The raw rows that documents give.
SELECT
    station_id,
    lenient_day AS observation_date,
    datatype,
    try_cast(number AS DECIMAL(38, 9)) AS value,
    ingestion_date
FROM $records
