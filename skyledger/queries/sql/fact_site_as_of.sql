WITH days AS (
    SELECT station_id, observation_date, (max(value) FILTER (datatype = 'TMAX'))::DOUBLE AS temp_max_c
    FROM $clean
    GROUP BY ALL
)
SELECT days.*, record_id, country, latitude, longitude, elevation_m
FROM days
LEFT JOIN station_metadata m ON days.station_id = m.station_id AND valid_from <= observation_date
QUALIFY row_number() OVER (PARTITION BY days.station_id, observation_date ORDER BY valid_from DESC, record_id DESC) = 1
