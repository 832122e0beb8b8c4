WITH RECURSIVE links AS (FROM $distances WHERE distance_km <= 10),
reachable(station_id, other_id) AS (
    SELECT DISTINCT station_id, station_id FROM station_metadata
    UNION
    SELECT reachable.station_id, neighbour_id FROM reachable JOIN links ON links.station_id = other_id
)
SELECT station_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY station_id
