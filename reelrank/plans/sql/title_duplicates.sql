-- Normal-form titles shared by several movies.
WITH t AS (SELECT movie_id, trim(regexp_replace(lower(nfc_normalize(title)), '\s+', ' ', 'g')) AS title_norm
           FROM movies WHERE title IS NOT NULL)
SELECT title_norm, count(*)::BIGINT AS movies, list_sort(list(movie_id)) AS movie_ids
FROM t WHERE title_norm <> '' GROUP BY title_norm HAVING count(*) >= 2
