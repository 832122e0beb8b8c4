-- The cleaned readings of source_rows, one row per station and day.
SELECT
    station_id,
    observation_date,
    (max(reading_value) FILTER (datatype = 'TMAX'))::DOUBLE AS temp_max_c,
    (max(reading_value) FILTER (datatype = 'TMIN'))::DOUBLE AS temp_min_c,
    (max(reading_value) FILTER (datatype = 'PRCP'))::DOUBLE AS precipitation_mm,
    (max(reading_value) FILTER (datatype = 'SNOW'))::DOUBLE AS snowfall_mm
FROM $staged
GROUP BY station_id, observation_date
