WITH fates AS (
    SELECT
        ingestion_date,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN row_number() OVER (
                PARTITION BY station_id, observation_date, datatype, value IS NULL
                ORDER BY ingestion_date DESC NULLS FIRST, value DESC
            ) > 1 THEN 'superseded'
            WHEN abs(value) > 700 AND coalesce(datatype IN ('TMAX', 'TMIN'), true) THEN 'out of range'
            ELSE 'kept'
        END AS fate
    FROM raw_observations
)
SELECT
    ingestion_date,
    count(*) AS raw_count,
    count(*) FILTER (fate = 'null') AS null_value_count,
    count(*) FILTER (fate = 'superseded') AS superseded_count,
    count(*) FILTER (fate = 'out of range') AS out_of_range_count,
    count(*) FILTER (fate = 'kept') AS kept_count
FROM fates
GROUP BY ingestion_date
