-- Overview texts shared word for word by several movies.
WITH latest AS (SELECT movie_id, lang, overview, keywords, updated_at FROM (
             SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY updated_at DESC) AS rn
             FROM movie_texts) WHERE rn = 1),
t AS (SELECT movie_id, trim(regexp_replace(lower(nfc_normalize(overview)), '\s+', ' ', 'g')) AS text
      FROM latest WHERE overview IS NOT NULL)
SELECT min(movie_id) AS first_movie_id, count(*)::BIGINT AS movies, list_sort(list(movie_id)) AS movie_ids,
       length(text)::INTEGER AS chars
FROM t GROUP BY text HAVING count(*) >= 2
