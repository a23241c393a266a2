-- Per movie, the fifteen most frequent cleaned, lower-cased tags.
WITH c AS (
  SELECT movieId, lower(trim(regexp_replace(regexp_replace(coalesce(tag, ''), '<[^>]+>|\x00', ' ', 'g'),
                                            '[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'))) AS tag
  FROM tags WHERE movieId IS NOT NULL),
n AS (SELECT movieId, tag, count(*) AS cnt FROM c WHERE tag <> '' GROUP BY movieId, tag),
r AS (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY cnt DESC, tag) AS rk FROM n)
SELECT movieId, list(tag ORDER BY rk) AS top_user_tags FROM r WHERE rk <= 15 GROUP BY movieId
