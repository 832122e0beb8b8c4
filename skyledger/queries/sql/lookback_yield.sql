WITH answers AS (
    SELECT *, list_sort([[r ->> 'date', r ->> 'datatype', r ->> 'value'] FOR r IN records]) AS content
    FROM $requests
    WHERE succeeded AND attempt BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY station_id, run_date, target_date ORDER BY attempt) = 1
)
SELECT
    run_date - target_date AS days_back,
    count(*) AS answer_count,
    count(*) FILTER (previous IS NULL) AS first_count,
    count(*) FILTER (previous IS NOT DISTINCT FROM content) AS unchanged_count,
    count(*) FILTER (len(previous) = 0 AND len(content) > 0) AS filled_count,
    count(*) FILTER (len(previous) > 0 AND len(content) = 0) AS emptied_count,
    count(*) FILTER (len(previous) > 0 AND len(content) > 0 AND previous IS DISTINCT FROM content) AS revised_count
FROM (SELECT *, lag(content) OVER (PARTITION BY station_id, target_date ORDER BY run_date) AS previous FROM answers)
GROUP BY days_back
