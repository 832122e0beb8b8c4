WITH versions AS (
    SELECT
        *,
        abs(value) <= 700 OR coalesce(datatype NOT IN ('TMAX', 'TMIN'), false) AS is_plausible,
        row_number() OVER (
            PARTITION BY station_id, observation_date, datatype
            ORDER BY ingestion_date DESC NULLS FIRST, value DESC
        ) AS age
    FROM raw_observations
    WHERE value IS NOT NULL
)
SELECT
    station_id,
    observation_date,
    datatype,
    first(value ORDER BY age)::DOUBLE AS rejected_value,
    first(ingestion_date ORDER BY age) AS rejected_on,
    (first(value ORDER BY age) FILTER (is_plausible))::DOUBLE AS last_plausible_value,
    first(ingestion_date ORDER BY age) FILTER (is_plausible) AS last_plausible_on
FROM versions
GROUP BY ALL
HAVING NOT first(is_plausible ORDER BY age)
