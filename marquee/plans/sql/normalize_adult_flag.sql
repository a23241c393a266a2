-- The adult flag as Yes, No or ''.
SELECT id, CASE WHEN lower(trim(adult)) IN ('true', '1', 'yes') THEN 'Yes'
                WHEN lower(trim(adult)) IN ('false', '0', 'no') THEN 'No' ELSE '' END AS adult
FROM movie_metadata
