SELECT
    station_id,
    observation_date + 1 AS gap_start,
    lead(observation_date) OVER (PARTITION BY station_id ORDER BY observation_date) - 1 AS gap_end,
    gap_end - observation_date AS gap_days
FROM (SELECT DISTINCT station_id, observation_date FROM $clean WHERE datatype IN ('TMAX', 'TMIN', 'PRCP', 'SNOW'))
QUALIFY gap_days > 0
