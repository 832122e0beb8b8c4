WITH documents AS $answers
SELECT * REPLACE (value::DOUBLE AS value) FROM $loaded_rows
