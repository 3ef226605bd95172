SELECT event_id, customer_id, product_id, event_type, event_ts AT TIME ZONE 'UTC' AS event_ts,
       context.platform AS platform, context.session_id AS session_id, app_version, source
FROM (
    SELECT *, 'events_json' AS source FROM web_events
    UNION ALL BY NAME
    SELECT *, 'events_json_v2' AS source FROM web_events_v2
) AS e
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY source, e.event_ts DESC NULLS LAST, customer_id DESC NULLS LAST,
             product_id DESC NULLS LAST, event_type DESC NULLS LAST, platform DESC NULLS LAST,
             session_id DESC NULLS LAST, app_version DESC NULLS LAST
) = 1
