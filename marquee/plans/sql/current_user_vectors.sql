-- Each user's usable snapshot vector with the latest version time.
WITH p AS (
  SELECT user_id, version,
         CASE WHEN regexp_matches(version, '^[0-9]{4}(-[0-9]{2}){4}$') THEN try_strptime(version, '%Y-%m-%d-%H-%M')
              WHEN regexp_matches(version, '^[0-9]{2}(-[0-9]{2}){4}$') THEN try_strptime(version, '%y-%m-%d-%H-%M') END AS vt,
         TRY_CAST(embedding AS DOUBLE[]) AS v
  FROM vector_snapshots),
cur AS (
  SELECT user_id, arg_max(version, (vt, version)) AS version, arg_max(v, (vt, version)) AS embedding
  FROM p WHERE vt IS NOT NULL AND v IS NOT NULL AND len(v) = 32
           AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND NOT isnan(x)))
  GROUP BY user_id)
SELECT user_id, version, embedding FROM cur
