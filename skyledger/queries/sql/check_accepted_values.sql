SELECT datatype, count(*) AS row_count
FROM $staged_raw
WHERE datatype NOT IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
GROUP BY datatype
