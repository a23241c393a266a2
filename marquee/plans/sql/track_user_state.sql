-- Per user: login count, last login, first and last seen; the last arrival wins.
WITH a AS (SELECT user_id, count(*) FILTER (WHERE event_type = 'login') AS logins,
                  arg_max(event_time, auth_event_id) FILTER (WHERE event_type = 'login') AS last_login,
                  arg_max(event_time, auth_event_id) AS last_auth, min(event_time) AS first_auth
           FROM auth_events GROUP BY user_id),
w AS (SELECT user_id, arg_max(event_time, event_id) AS last_watch, min(event_time) AS first_watch
      FROM watch_events GROUP BY user_id)
SELECT coalesce(a.user_id, w.user_id) AS user_id, CAST(coalesce(a.logins, 0) AS INTEGER) AS login_count,
       a.last_login AS last_login_at, least(a.first_auth, w.first_watch) AS first_seen_at,
       greatest(a.last_auth, w.last_watch) AS last_seen_at
FROM a FULL OUTER JOIN w ON a.user_id = w.user_id
