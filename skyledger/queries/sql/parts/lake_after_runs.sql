SELECT station_id, ingestion_date, coalesce(landed.body, stored.body) AS body
FROM bronze_objects stored
FULL JOIN $fetched landed USING (station_id, ingestion_date)
