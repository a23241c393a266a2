WITH rows AS (
  SELECT 'links' AS source_table, 'movieId' AS source_column, 'movies' AS target_table, movieId AS id FROM links
  UNION ALL SELECT 'ratings', 'movieId', 'movies', movieId FROM ratings
  UNION ALL SELECT 'tags', 'movieId', 'movies', movieId FROM tags
  UNION ALL SELECT 'movie_vectors', 'movieId', 'movies', movieId FROM movie_vectors
  UNION ALL SELECT 'watch_exports', 'movie_id', 'movies', movie_id FROM watch_exports
  UNION ALL SELECT 'watch_events', 'movie_id', 'movies', movie_id FROM watch_events
  UNION ALL SELECT 'player_watches', 'movie_id', 'movies', movie_id FROM player_watches
  UNION ALL SELECT 'links', 'tmdbId', 'movie_metadata', tmdbId FROM links),
targets AS (
  SELECT DISTINCT 'movies' AS target_table, movieId AS id FROM movies WHERE movieId IS NOT NULL
  UNION ALL SELECT DISTINCT 'movie_metadata', id FROM movie_metadata WHERE id IS NOT NULL),
used AS (
  SELECT source_table, source_column, count(DISTINCT t.id) AS n FROM rows r JOIN targets t USING (target_table, id) GROUP BY ALL)
SELECT r.source_table, r.source_column, r.target_table, count(*) AS row_count, count(*) - count(r.id) AS null_count,
       count(*) FILTER (r.id IS NOT NULL AND t.id IS NULL) AS orphan_rows,
       count(DISTINCT r.id) FILTER (t.id IS NULL) AS orphan_ids,
       (SELECT count(*) FROM targets x WHERE x.target_table = r.target_table) - coalesce(any_value(u.n), 0) AS unused_ids
FROM rows r LEFT JOIN targets t USING (target_table, id) LEFT JOIN used u USING (source_table, source_column)
GROUP BY r.source_table, r.source_column, r.target_table
