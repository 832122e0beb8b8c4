-- The records of documents, with their dates read both ways and their numbers still as text.
SELECT
    station_id,
    ingestion_date,
    CASE WHEN regexp_matches(stamp, '^\d{4}-\d\d-\d\d') AND stamp NOT LIKE '0000%'
        THEN try_cast(left(stamp, 10) AS DATE) END AS lenient_day,
    CASE WHEN regexp_full_match(stamp, '.{10}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN lenient_day END AS strict_day,
    datatype,
    CASE WHEN regexp_full_match(amount, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN amount END AS number
FROM (
    SELECT *, record ->> 'date' AS stamp, record ->> 'datatype' AS datatype, record ->> 'value' AS amount
    FROM (SELECT station_id, ingestion_date, unnest(records) AS record FROM $parsed)
)
