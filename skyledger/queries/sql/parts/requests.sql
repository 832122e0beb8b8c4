WITH documents AS (SELECT DISTINCT * FROM api_responses)
SELECT *, coalesce(status < 400 AND records IS NOT NULL, false) AS succeeded FROM $parsed
