-- One valid unit-length vector per movie: element-wise smallest usable row, normalised.
WITH u AS (
  SELECT movieId AS movie_id, embedding FROM movie_vectors
  WHERE embedding IS NOT NULL AND len(embedding) = 32
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x)))),
m AS (SELECT movie_id, min(embedding) AS v FROM u GROUP BY movie_id),
n AS (SELECT movie_id, v, greatest(sqrt(list_reduce(list_transform(v, lambda y: y * y), lambda a, b: a + b)), 1e-12) AS nv FROM m)
SELECT movie_id, list_transform(v, lambda x: x / nv) AS embedding FROM n
