-- Document frequency and smoothed idf per term.
WITH docs AS (SELECT movie_id, concat_ws(' ', title, genres) AS features FROM movies),
toks AS (SELECT movie_id, unnest(regexp_extract_all(lower(features), '[\p{L}\p{N}_]{2,}')) AS term FROM docs),
counts AS (SELECT movie_id, term, count(*) AS cnt FROM toks WHERE term NOT IN ({stop_words}) GROUP BY movie_id, term),
idf AS (SELECT term, count(*) AS df, ln((1.0 + (SELECT count(*) FROM movies)) / (1.0 + count(*))) + 1 AS idf
        FROM counts GROUP BY term),
raw AS (SELECT c.movie_id, c.term, c.cnt * i.idf AS raw FROM counts c JOIN idf i USING (term)),
w AS (SELECT movie_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight FROM raw)
SELECT term, df::BIGINT AS df, idf FROM idf
