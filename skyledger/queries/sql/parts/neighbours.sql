SELECT
    station_id,
    neighbour_id,
    row_number() OVER (PARTITION BY station_id ORDER BY round(distance_km, 9), neighbour_id) AS rank_no,
    distance_km
FROM $distances
WHERE distance_km <= 50
QUALIFY rank_no <= 8
