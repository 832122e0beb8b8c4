WITH source_rows AS (FROM raw_observations)
SELECT * FROM $wide_fact
