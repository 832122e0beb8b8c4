SELECT station_id, observation_date, datatype, reading_value AS value
FROM $staged_raw
WHERE station_id IS NOT NULL AND observation_date IS NOT NULL AND datatype IS NOT NULL
