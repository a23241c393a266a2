-- Per session: owner, status, start, end and watch totals.
WITH a AS (SELECT coalesce(session_id, 'fallback-' || user_id || '-' || auth_event_id) AS session_id,
                  auth_event_id AS id, user_id, event_type, event_time, created_at FROM auth_events),
w AS (SELECT session_id, event_id AS id, user_id, event_time, created_at, watch_duration_seconds
      FROM watch_events WHERE session_id IS NOT NULL),
openers AS (SELECT session_id, created_at, 0 AS k, id, event_time, user_id FROM a WHERE event_type = 'login'
            UNION ALL SELECT session_id, created_at, 1, id, event_time, user_id FROM w),
s AS (SELECT session_id, arg_min(event_time, (created_at, k, id)) AS start FROM openers GROUP BY session_id),
la AS (SELECT session_id, arg_max(event_type, id) AS last_type, arg_max(event_time, id) AS last_time,
              arg_max(user_id, id) FILTER (WHERE event_type = 'login') AS login_user FROM a GROUP BY session_id),
ws AS (SELECT session_id, count(*) AS c, sum(watch_duration_seconds) AS d, arg_max(event_time, id) AS last_watch,
              arg_min(user_id, id) AS first_user FROM w GROUP BY session_id)
SELECT s.session_id, coalesce(la.login_user, ws.first_user) AS user_id,
       CASE WHEN la.last_type = 'logout' THEN 'closed' ELSE 'active' END AS status,
       s.start AS session_start_time, CASE WHEN la.last_type = 'logout' THEN la.last_time END AS session_end_time,
       ws.last_watch AS last_event_time, CAST(coalesce(ws.c, 0) AS INTEGER) AS event_count,
       coalesce(ws.d, 0.0) AS total_watch_duration_seconds
FROM s LEFT JOIN la USING (session_id) LEFT JOIN ws USING (session_id)
