-- Metadata rows whose id is a non-null tmdbId of some link.
SELECT * FROM movie_metadata m
WHERE m.id IS NOT NULL AND EXISTS (SELECT 1 FROM links l WHERE l.tmdbId IS NOT NULL AND l.tmdbId = m.id)
