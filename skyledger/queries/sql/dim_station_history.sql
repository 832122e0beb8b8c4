WITH daily AS (
    SELECT *, struct_pack(name, country, latitude, longitude, elevation_m) AS details
    FROM station_metadata
    QUALIFY row_number() OVER (PARTITION BY station_id, valid_from ORDER BY record_id DESC) = 1
),
starts AS (FROM daily QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY station_id ORDER BY valid_from))
SELECT
    station_id,
    row_number() OVER timeline AS version_no,
    valid_from,
    lead(valid_from) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current,
    name,
    country,
    latitude,
    longitude,
    elevation_m
FROM starts
WINDOW timeline AS (PARTITION BY station_id ORDER BY valid_from)
