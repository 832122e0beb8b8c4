WITH documents AS (FROM bronze_objects)
SELECT * FROM $long_fact
