SELECT * REPLACE (reading_value::DOUBLE AS reading_value) FROM $staged_raw
