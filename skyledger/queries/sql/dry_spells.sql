WITH clean AS $clean,
dry AS (SELECT station_id, observation_date AS day FROM clean WHERE datatype = 'PRCP' AND value >= 0 AND value < 1),
starts AS (FROM dry a ANTI JOIN dry b ON a.station_id = b.station_id AND b.day = a.day - 1),
ends AS (FROM dry a ANTI JOIN dry b ON a.station_id = b.station_id AND b.day = a.day + 1),
spells AS (
    SELECT starts.station_id, starts.day AS start_date, min(ends.day) AS end_date
    FROM starts
    JOIN ends ON starts.station_id = ends.station_id AND ends.day >= starts.day
    GROUP BY ALL
)
SELECT
    *,
    end_date - start_date + 1 AS spell_days,
    (
        SELECT max(value)::DOUBLE FROM clean
        WHERE station_id = spells.station_id AND datatype = 'TMAX' AND observation_date BETWEEN start_date AND end_date
    ) AS highest_temp_c
FROM spells
WHERE spell_days >= 10
