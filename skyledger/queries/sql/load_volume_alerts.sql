WITH calendar AS (
    SELECT unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))::DATE AS ingestion_date
    FROM raw_observations
),
days AS (
    SELECT ingestion_date, count(r.ingestion_date) AS row_count
    FROM calendar
    LEFT JOIN raw_observations r USING (ingestion_date)
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN count(*) OVER week = 7 THEN median(row_count) OVER week END::BIGINT AS baseline,
    CASE WHEN row_count < 0.75 * baseline THEN 'low' WHEN row_count > 1.5 * baseline THEN 'high' ELSE 'ok' END AS status
FROM days
WINDOW week AS (ORDER BY ingestion_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
