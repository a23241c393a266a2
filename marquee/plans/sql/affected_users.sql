-- Users with watch events past the last processed offset.
WITH o AS (SELECT coalesce(max(event_id), 0) AS off FROM watch_events
           WHERE created_at < TIMESTAMPTZ '2026-11-25 00:00:00+00')
SELECT DISTINCT user_id FROM watch_events, o WHERE event_id > o.off
