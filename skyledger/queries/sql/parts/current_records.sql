SELECT *
FROM station_metadata
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY valid_from DESC, record_id DESC) = 1
