-- The fifty movies with the most all-time watch seconds.
WITH m AS (SELECT movie_id, sum(watch_duration_seconds) AS score, count(*) AS c FROM watch_events GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY score DESC, c DESC, movie_id) AS INTEGER) AS rank_position, movie_id, score
FROM m ORDER BY score DESC, c DESC, movie_id LIMIT 50
