-- Typed, valid rating rows.
WITH t AS (SELECT userId AS user_id, movieId AS movie_id, CASE WHEN regexp_matches(trim(rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating, "timestamp" FROM ratings)
SELECT user_id, movie_id, rating, "timestamp" FROM t
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND "timestamp" IS NOT NULL
  AND "timestamp" > 0 AND rating BETWEEN 0.5 AND 5.0
