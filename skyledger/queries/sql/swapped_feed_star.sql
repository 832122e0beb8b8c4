SELECT
    md5(user_id || '-' || ts::DATE || '-' || event_type) AS observation_key,
    md5(user_id::VARCHAR) AS entity_key,
    md5(ts::DATE::VARCHAR) AS date_key,
    user_id,
    ts::DATE AS event_date,
    event_type,
    value
FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL AND isfinite(value)
QUALIFY row_number() OVER (PARTITION BY user_id, ts::DATE, event_type ORDER BY ts DESC, value DESC) = 1
