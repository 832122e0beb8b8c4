-- The cleaned readings of source_rows.
SELECT *
FROM (
    SELECT station_id, observation_date, datatype, value AS reading_value, ingestion_date
    FROM source_rows
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, observation_date, datatype
        ORDER BY ingestion_date DESC NULLS FIRST, value DESC
    ) = 1
)
WHERE abs(reading_value) <= 700 OR datatype NOT IN ('TMAX', 'TMIN')
