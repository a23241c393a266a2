WITH rows AS (
  SELECT user_id, movie_id, event_time, watch_duration_seconds, session_id, created_at FROM watch_exports
  UNION ALL SELECT user_id, movie_id, event_time, watch_duration_seconds, session_id, created_at FROM watch_events
  UNION ALL SELECT user_id, movie_id, event_time, watch_duration_seconds, NULL, created_at FROM player_watches)
SELECT user_id, movie_id, event_time, max(watch_duration_seconds) AS watch_duration_seconds,
       min(session_id) AS session_id, min(created_at) AS first_created_at, count(*)::INT AS copy_count
FROM rows GROUP BY ALL
