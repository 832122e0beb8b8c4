WITH located AS (FROM $current_records WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT
    a.station_id,
    b.station_id AS neighbour_id,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(a.latitude - b.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
    ))) AS distance_km
FROM located a
JOIN located b ON a.station_id <> b.station_id
