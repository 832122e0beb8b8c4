SELECT
    datatype,
    count(c.datatype) > 0 AS in_catalog,
    count(is_raw) AS row_count,
    count(is_raw) - count(value) AS null_count,
    count(*) FILTER (value < lowest) AS below_count,
    count(*) FILTER (value > highest) AS above_count,
    min(value)::DOUBLE AS min_value,
    max(value)::DOUBLE AS max_value
FROM (SELECT *, true AS is_raw FROM raw_observations)
FULL JOIN datatype_catalog c USING (datatype)
GROUP BY ALL
