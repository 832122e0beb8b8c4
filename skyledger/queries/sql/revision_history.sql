SELECT
    station_id,
    observation_date,
    datatype,
    row_number() OVER timeline AS version_no,
    value::DOUBLE AS value,
    ingestion_date AS valid_from,
    lead(ingestion_date) OVER timeline AS valid_to
FROM $arrivals
WHERE value IS DISTINCT FROM previous
WINDOW timeline AS (PARTITION BY station_id, observation_date, datatype ORDER BY ingestion_date)
