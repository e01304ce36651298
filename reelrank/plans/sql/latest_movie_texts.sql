-- Current overview row per movie.
WITH latest AS (SELECT movie_id, lang, overview, keywords, updated_at FROM (
             SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY updated_at DESC) AS rn
             FROM movie_texts) WHERE rn = 1),
v AS (SELECT movie_id, count(DISTINCT updated_at) AS versions FROM movie_texts GROUP BY movie_id)
SELECT l.movie_id, l.lang, l.overview, l.keywords, l.updated_at, v.versions::INTEGER AS versions
FROM latest l JOIN v USING (movie_id)
