-- The raw table after loading documents.
SELECT station_id, observation_date, datatype, value, ingestion_date
FROM raw_observations
ANTI JOIN (SELECT * FROM $parsed WHERE records IS NOT NULL) USING (station_id, ingestion_date)
UNION ALL
SELECT * FROM $loaded_rows
