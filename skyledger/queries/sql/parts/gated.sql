-- The report of a strict build, from the table checks.
SELECT
    model,
    check_name,
    column_name,
    CASE WHEN NOT is_skipped THEN failures END AS failures,
    CASE WHEN is_skipped THEN 'skipped' WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status
FROM (
    SELECT *, EXISTS (FROM checks earlier WHERE earlier.layer < this.layer AND earlier.failures > 0) AS is_skipped
    FROM checks this
)
