WITH steps AS (
    SELECT
        station_id,
        datatype,
        observation_date AS before_date,
        lead(observation_date) OVER series AS after_date,
        value::DOUBLE AS before_value,
        lead(value::DOUBLE) OVER series AS after_value
    FROM $clean
    WHERE datatype IN ('TMAX', 'TMIN')
    WINDOW series AS (PARTITION BY station_id, datatype ORDER BY observation_date)
)
SELECT
    station_id,
    datatype,
    before_date + ahead::INT AS observation_date,
    before_date,
    after_date,
    before_value + (after_value - before_value) * ahead / (after_date - before_date) AS filled_value
FROM steps, range(1, 4) days(ahead)
WHERE after_date - before_date <= 4 AND ahead < after_date - before_date
