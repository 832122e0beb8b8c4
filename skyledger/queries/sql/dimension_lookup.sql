WITH documents AS (FROM bronze_objects)
SELECT station_id, observation_date AS date_day, dayname(observation_date) AS day_name, datatype, value
FROM $lake_readings
