WITH lags AS (
    SELECT
        ingestion_date - observation_date AS lag_days,
        count(*) FILTER (previous IS NULL) AS first_count,
        count(*) FILTER (previous <> value) AS revision_count,
        count(*) FILTER (previous = value) AS resend_count
    FROM $arrivals
    GROUP BY ALL
)
SELECT
    *,
    sum(first_count + revision_count) OVER (ORDER BY lag_days) / sum(first_count + revision_count) OVER ()
        AS cumulative_share,
    lag_days BETWEEN 0 AND 3 AS in_lookback
FROM lags
