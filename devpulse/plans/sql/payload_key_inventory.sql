-- Top-level payload keys per event type with how many events carry each, and when.
WITH keyed AS (
    SELECT event_type, created_at, unnest(list_distinct(json_keys(raw_payload))) AS payload_key
    FROM gh_events
)
SELECT event_type, payload_key, CAST(count(*) AS BIGINT) AS events,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM keyed GROUP BY event_type, payload_key
