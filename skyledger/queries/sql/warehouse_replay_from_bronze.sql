WITH documents AS (FROM bronze_objects), source_rows AS $loaded_rows
SELECT * FROM $station_days
