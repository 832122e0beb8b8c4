SELECT
    station_id,
    typed_observation_date AS observation_date,
    datatype,
    typed_value::DOUBLE AS value,
    typed_ingestion_date AS ingestion_date
FROM $typed_lines
ANTI JOIN $rejected_fields USING (line_no)
