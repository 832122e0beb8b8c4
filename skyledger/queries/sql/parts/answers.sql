-- The deciding answer for each station and date in the whole request log.
SELECT station_id, target_date AS ingestion_date, body
FROM $requests
WHERE succeeded
QUALIFY row_number() OVER (PARTITION BY station_id, target_date ORDER BY run_date DESC, attempt) = 1
