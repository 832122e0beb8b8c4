SELECT
    time_bucket(INTERVAL 10 MINUTES, requested_at) AS window_start,
    count(*) AS request_count,
    count(*) FILTER (status IS NULL OR status >= 400) AS error_count,
    count(*) FILTER (status = 429) AS throttled_count,
    4 * error_count > request_count AS is_alert
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY window_start
