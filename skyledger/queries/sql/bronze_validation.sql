WITH documents AS (FROM bronze_objects),
parsed AS $parsed,
records AS (FROM $records JOIN documents USING (station_id, ingestion_date)),
defects(object_key, defect) AS (
    SELECT object_key, 'malformed' FROM parsed WHERE records IS NULL
    UNION ALL
    SELECT object_key, 'cut_off'
    FROM (
        SELECT *, (CASE WHEN records IS NOT NULL THEN body END) -> '$.metadata.resultset.count' AS announced
        FROM parsed
    )
    WHERE json_type(announced) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND try_cast(announced AS DOUBLE) > len(records)
    UNION ALL SELECT object_key, 'bad_date' FROM records WHERE strict_day IS NULL
    UNION ALL SELECT object_key, 'other_date' FROM records WHERE strict_day <> ingestion_date
    UNION ALL SELECT object_key, 'no_datatype' FROM records WHERE datatype IS NULL
    UNION ALL SELECT object_key, 'bad_value' FROM records WHERE number IS NULL
)
SELECT *, count(*) AS defect_count FROM defects GROUP BY ALL
