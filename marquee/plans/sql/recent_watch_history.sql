-- Each user's 200 newest watches within 720 hours before 2026-12-01.
WITH r AS (SELECT user_id, event_id, movie_id, event_time, watch_duration_seconds,
                  row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) AS rk
           FROM watch_events WHERE event_time >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR)
SELECT user_id, CAST(rk AS INTEGER) AS recency_rank, event_id, movie_id, event_time, watch_duration_seconds
FROM r WHERE rk <= 200
