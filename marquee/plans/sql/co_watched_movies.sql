WITH seen AS (SELECT DISTINCT user_id, movie_id FROM watch_events),
viewers AS (SELECT movie_id, count(*) AS n FROM seen GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_viewers
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY ALL HAVING count(*) >= 2),
scored AS (
  SELECT p.*, shared_viewers / (v.n + o.n - shared_viewers) AS score
  FROM pairs p JOIN viewers v USING (movie_id) JOIN viewers o ON o.movie_id = p.other_movie_id)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, other_movie_id)::INT AS rank,
       other_movie_id, shared_viewers, score
FROM scored QUALIFY rank <= 10
