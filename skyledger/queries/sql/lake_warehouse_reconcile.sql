WITH documents AS (FROM bronze_objects),
sides AS (
    SELECT *, true AS in_lake FROM $loaded_rows
    UNION ALL BY NAME
    SELECT *, false AS in_lake
    FROM raw_observations
    SEMI JOIN (FROM $parsed WHERE records IS NOT NULL) USING (station_id, ingestion_date)
)
SELECT
    station_id,
    ingestion_date,
    observation_date,
    datatype,
    value::DOUBLE AS value,
    count(*) FILTER (in_lake) AS lake_count,
    count(*) FILTER (NOT in_lake) AS warehouse_count
FROM sides
GROUP BY station_id, ingestion_date, observation_date, datatype, sides.value
HAVING lake_count <> warehouse_count
