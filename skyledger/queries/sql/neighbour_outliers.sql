WITH highs AS (SELECT station_id, observation_date, value::DECIMAL(18, 10) AS value FROM $clean WHERE datatype = 'TMAX')
SELECT
    own.station_id,
    own.observation_date,
    own.value::DOUBLE AS temp_max_c,
    count(*) AS neighbour_count,
    median(other.value)::DOUBLE AS neighbour_median
FROM highs own
JOIN $neighbours USING (station_id)
JOIN highs other ON other.station_id = neighbour_id AND other.observation_date = own.observation_date
GROUP BY own.station_id, own.observation_date, own.value
HAVING count(*) >= 3 AND abs(own.value - median(other.value)) > 10
