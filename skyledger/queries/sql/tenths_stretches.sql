WITH days AS (
    SELECT
        station_id,
        observation_date,
        max(value::DOUBLE) FILTER (datatype = 'TMAX') AS high,
        max(value::DOUBLE) FILTER (datatype = 'TMIN') AS low,
        bool_or(value NOT BETWEEN -90 AND 60 AND value BETWEEN -900 AND 600) AS is_impossible
    FROM $clean
    WHERE datatype IN ('TMAX', 'TMIN')
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        greatest(median(abs(high - low)) OVER (PARTITION BY station_id), 3) AS usual_range,
        CASE WHEN low IS NULL THEN high WHEN high IS NULL THEN low END AS lone,
        if(low IS NULL, median(high) OVER season, median(low) OVER season) AS usual
    FROM days
    WINDOW season AS (PARTITION BY station_id, floor((observation_date - DATE '1970-01-01') / 128))
),
suspects AS (
    FROM compared
    WHERE is_impossible
        OR abs(high - low) - 1e-10 BETWEEN 3.2 * usual_range AND 32 * usual_range
        OR lone BETWEEN -900 AND 600 AND abs(lone - usual) > greatest(25 + 1e-10, 2 * abs(lone / 10 - usual))
),
starts AS (
    SELECT a.station_id, a.observation_date AS start_date
    FROM suspects a
    ANTI JOIN suspects b ON a.station_id = b.station_id AND a.observation_date - b.observation_date BETWEEN 1 AND 4
)
SELECT
    suspects.station_id,
    start_date,
    max(observation_date) AS end_date,
    count(*) AS spell_days,
    avg(high) / 10 AS scaled_temp_max_c,
    avg(low) / 10 AS scaled_temp_min_c
FROM suspects
ASOF JOIN starts ON suspects.station_id = starts.station_id AND observation_date >= start_date
GROUP BY ALL
HAVING count(*) >= 3
