-- Exported rows of versions stamped strictly after 20261015000000.
WITH t AS (
  SELECT *, CASE WHEN regexp_matches(export_version, '^[0-9]{14}$') THEN try_strptime(export_version, '%Y%m%d%H%M%S')
                 WHEN regexp_matches(export_version, '^[0-9]{12}$') THEN try_strptime(export_version, '%y%m%d%H%M%S') END AS export_time
  FROM watch_exports)
SELECT export_version, file_name, event_id, user_id, movie_id, session_id, event_type, event_time,
       watch_duration_seconds, created_at, export_time
FROM t WHERE export_time > TIMESTAMP '2026-10-15 00:00:00'
