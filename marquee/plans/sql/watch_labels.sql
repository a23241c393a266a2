-- Log-scale watch label capped at ten minutes.
SELECT event_id, watch_duration_seconds,
       least(1.0, ln(1 + least(600.0, greatest(0.0, watch_duration_seconds))) / ln(1 + 600.0)) AS label
FROM watch_events
