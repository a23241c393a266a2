-- Held-out tail of each active user's timeline.
WITH t AS (SELECT userId AS user_id, movieId AS movie_id, CASE WHEN regexp_matches(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating, "timestamp" FROM ratings),
c AS (SELECT user_id, movie_id, rating, "timestamp" FROM t
      WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND "timestamp" IS NOT NULL
        AND "timestamp" > 0 AND rating BETWEEN 0.5 AND 5.0),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", movie_id, rating) AS ord,
             count(*) OVER (PARTITION BY user_id) AS n FROM c),
k AS (SELECT *, CAST(least(greatest(3, floor(n * CAST(0.7 AS DOUBLE))), n - 1) AS BIGINT) AS b FROM r WHERE n >= 5)
SELECT user_id, movie_id, rating, "timestamp", make_timestamp("timestamp" * 1000000) AS event_time,
       CAST(ord - b AS INTEGER) AS future_event_order
FROM k WHERE b >= 3 AND ord > b
