-- Every online user gets the first twenty movies by all-time watch seconds.
WITH m AS (SELECT movie_id, sum(watch_duration_seconds) AS score, count(*) AS c FROM watch_events GROUP BY movie_id),
top AS (SELECT CAST(row_number() OVER (ORDER BY score DESC, c DESC, movie_id) AS INTEGER) AS rank, movie_id, score
        FROM m ORDER BY score DESC, c DESC, movie_id LIMIT 20),
u AS (SELECT user_id FROM auth_events UNION SELECT user_id FROM watch_events)
SELECT u.user_id, top.rank, top.movie_id, top.score FROM u CROSS JOIN top
