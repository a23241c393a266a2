-- Metadata free text cleaned: nulls to '', markup and NUL to spaces, white space collapsed, trimmed.
SELECT id,
  trim(regexp_replace(regexp_replace(coalesce(title, ''), '<[^>]+>|\x00', ' ', 'g'), '[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g')) AS title,
  trim(regexp_replace(regexp_replace(coalesce(original_title, ''), '<[^>]+>|\x00', ' ', 'g'), '[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g')) AS original_title,
  trim(regexp_replace(regexp_replace(coalesce(overview, ''), '<[^>]+>|\x00', ' ', 'g'), '[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g')) AS overview,
  trim(regexp_replace(regexp_replace(coalesce(tagline, ''), '<[^>]+>|\x00', ' ', 'g'), '[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g')) AS tagline
FROM movie_metadata
