WITH documents AS (FROM bronze_objects), staging AS $lake_readings
SELECT * FROM $calendar
