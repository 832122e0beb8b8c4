WITH records AS (SELECT ingestion_date, unnest(records) AS record FROM $parsed_lake),
fields AS (
    SELECT
        ingestion_date,
        field.key AS field_name,
        CASE
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type)
        END AS json_type
    FROM records, json_each(record) field
    WHERE json_type(record) = 'OBJECT'
)
SELECT
    field_name,
    json_type,
    count(*) AS record_count,
    min(ingestion_date) AS first_date,
    max(ingestion_date) AS last_date,
    (field_name, json_type) IN (('date', 'string'), ('datatype', 'string'), ('value', 'number')) AS is_declared
FROM fields
GROUP BY field_name, json_type
