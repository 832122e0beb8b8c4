-- The rows of documents, each with the records of its body; null if that is malformed.
SELECT
    * EXCLUDE (document),
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN NULL
        WHEN json_type(document, '$.results') = 'ARRAY' THEN json_extract(document, '$.results[*]')
        WHEN coalesce(json_type(document, '$.results'), 'NULL') = 'NULL' THEN []::JSON[]
    END AS records
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM documents)
