SELECT
    station_id,
    ingestion_date,
    CASE WHEN answer.body IS NULL THEN 'kept' WHEN stored.body IS NULL THEN 'added' ELSE 'replaced' END AS action,
    md5(coalesce(answer.body, stored.body)) AS body_md5
FROM bronze_objects stored
FULL JOIN $answers answer USING (station_id, ingestion_date)
