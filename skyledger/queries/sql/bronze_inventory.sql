SELECT
    station_id,
    count(*) AS object_count,
    count(*) FILTER (body = '') AS zero_byte_count,
    sum(strlen(body))::BIGINT AS total_bytes,
    min(ingestion_date) AS first_date,
    max(ingestion_date) AS last_date,
    first(object_key ORDER BY strlen(body) DESC, object_key) AS largest_key,
    max(strlen(body)) AS largest_bytes
FROM bronze_objects
WHERE starts_with(object_key, 'raw/')
GROUP BY station_id
