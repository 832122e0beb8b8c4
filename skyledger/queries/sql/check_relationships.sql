SELECT * REPLACE (value::DOUBLE AS value)
FROM raw_observations
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM station_metadata)
