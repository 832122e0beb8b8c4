WITH clean AS $clean,
temperatures AS (FROM clean WHERE datatype IN ('TMAX', 'TMIN')),
weeks AS (
    FROM temperatures
    QUALIFY count(*) OVER (
        PARTITION BY station_id, datatype, value
        ORDER BY observation_date RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAYS FOLLOWING
    ) = 7
),
flags AS (
    SELECT low.*, 'crossed' AS flag
    FROM clean low
    JOIN clean high USING (station_id, observation_date)
    WHERE low.datatype = 'TMIN' AND high.datatype = 'TMAX' AND low.value > high.value
    UNION
    SELECT *, 'negative' FROM clean WHERE datatype IN ('PRCP', 'SNOW') AND value < 0
    UNION
    SELECT t.*, 'spike'
    FROM temperatures t
    JOIN temperatures a
        ON a.station_id = t.station_id AND a.datatype = t.datatype AND a.observation_date = t.observation_date - 1
    JOIN temperatures b
        ON b.station_id = t.station_id AND b.datatype = t.datatype AND b.observation_date = t.observation_date + 1
    WHERE t.value > greatest(a.value, b.value) + 15 OR t.value < least(a.value, b.value) - 15
    UNION
    SELECT station_id, observation_date + ahead::INT, datatype, value, 'stuck' FROM weeks, range(7) days(ahead)
)
SELECT station_id, observation_date, datatype, flag, value::DOUBLE AS value FROM flags
