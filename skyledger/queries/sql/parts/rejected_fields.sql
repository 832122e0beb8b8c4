WITH lines AS $typed_lines
SELECT line_no, column_name, raw_text
FROM (
    SELECT line_no, 'value' AS column_name, value AS raw_text FROM lines WHERE typed_value IS NULL
    UNION ALL SELECT line_no, 'observation_date', observation_date FROM lines WHERE typed_observation_date IS NULL
    UNION ALL SELECT line_no, 'ingestion_date', ingestion_date FROM lines WHERE typed_ingestion_date IS NULL
)
WHERE raw_text IS NOT NULL
