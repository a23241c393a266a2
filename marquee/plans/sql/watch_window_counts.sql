-- Five-minute windows of finished watches aligned to the hour.
WITH w AS (SELECT time_bucket(INTERVAL 5 MINUTE, CAST(event_time AS TIMESTAMP)) AS s, watch_duration_seconds
           FROM watch_events WHERE event_type = 'finish')
SELECT s AS window_start_time, s + INTERVAL 5 MINUTE AS window_end_time, count(*) AS total_count,
       count(*) FILTER (WHERE watch_duration_seconds < 10.0) AS abnormal_count
FROM w GROUP BY s
