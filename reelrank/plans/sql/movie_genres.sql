-- One row per movie and genre.
WITH genres AS (SELECT DISTINCT movie_id, g AS genre FROM (
              SELECT movie_id, lower(regexp_replace(unnest(string_split(genres, '|')), '^\s+|\s+$', '', 'g')) AS g
              FROM movies WHERE genres IS NOT NULL) WHERE g <> '' AND g <> '(no genres listed)')
SELECT movie_id, genre FROM genres
