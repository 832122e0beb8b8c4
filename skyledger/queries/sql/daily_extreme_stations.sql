SELECT
    observation_date,
    datatype,
    row_number() OVER (
        PARTITION BY observation_date, datatype
        ORDER BY CASE WHEN datatype = 'TMIN' THEN value ELSE -value END, station_id
    ) AS rank_no,
    station_id,
    value::DOUBLE AS value
FROM $clean
WHERE datatype IN ('TMAX', 'TMIN') OR (datatype IN ('PRCP', 'SNOW') AND value > 0)
QUALIFY rank_no <= 5
