SELECT
    *,
    CASE WHEN regexp_full_match(observation_date, ' *\d{4}-\d\d-\d\d *') AND NOT contains(observation_date, '0000')
        THEN try_cast(observation_date AS DATE) END AS typed_observation_date,
    CASE WHEN regexp_full_match(ingestion_date, ' *\d{4}-\d\d-\d\d *') AND NOT contains(ingestion_date, '0000')
        THEN try_cast(ingestion_date AS DATE) END AS typed_ingestion_date,
    CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(value) AS DECIMAL(38, 9)) END AS typed_value
FROM reload_rows
