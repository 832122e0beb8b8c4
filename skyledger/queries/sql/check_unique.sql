WITH cells(table_name, column_name, repeated_value) AS (
    SELECT 'station_list', 'station_id', station_id FROM station_list
    UNION ALL SELECT 'station_metadata', 'record_id', record_id::VARCHAR FROM station_metadata
    UNION ALL SELECT 'station_metadata', 'station_id', station_id FROM station_metadata
    UNION ALL SELECT 'bronze_objects', 'object_key', object_key FROM bronze_objects
)
SELECT *, count(*) AS row_count FROM cells WHERE repeated_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
