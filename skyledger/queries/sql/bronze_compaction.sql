SELECT object_key, station_id, ingestion_date, strlen(body) AS size_bytes, md5(body) AS body_md5 FROM bronze_objects
