-- The lake's staging over documents.
SELECT station_id, strict_day AS observation_date, datatype, try_cast(number AS DECIMAL(38, 3))::DOUBLE AS value
FROM $records
