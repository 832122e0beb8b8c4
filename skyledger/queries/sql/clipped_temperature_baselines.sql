-- Values are whole billionths here, so that the three-deviation test is exact.
WITH RECURSIVE passes(station_id, datatype, month, reading_count, kept, rounds) AS (
    SELECT
        station_id, datatype, month(observation_date), count(*),
        list((value::DECIMAL(12, 9) * 1000000000::DECIMAL(20))::HUGEINT), 0
    FROM $clean
    WHERE datatype IN ('TMAX', 'TMIN')
    GROUP BY ALL
    HAVING count(*) >= 15
    UNION ALL
    SELECT station_id, datatype, month, reading_count, remaining, rounds + 1
    FROM (
        SELECT *, [x FOR x IN kept IF (n * x - s) * (n * x - s) * (n - 1) <= 9 * n * (n * q - s * s)] AS remaining
        FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([x * x FOR x IN kept]) AS q FROM passes)
    )
    WHERE len(remaining) < n
)
SELECT
    station_id,
    datatype,
    month,
    reading_count,
    len(kept) AS kept_count,
    rounds::BIGINT AS rounds,
    list_avg(kept) / 1e9 AS mean_value,
    list_stddev_samp(kept) / 1e9 AS stddev_value
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY station_id, datatype, month)
