-- Every version of every catalog entry.
WITH lines AS (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS body
           FROM catalog_feed),
rec AS (SELECT * FROM lines WHERE line <> '' AND body <> 'movieId,title,genres'),
f AS (SELECT * REPLACE (list_transform(f, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f)
      FROM (SELECT *, CASE WHEN regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*')
                     THEN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) END AS f FROM rec)),
chk AS (SELECT *, CASE WHEN f IS NULL THEN 'bad_quote'
                       WHEN len(f) <> 3 THEN 'field_count'
                       WHEN NOT regexp_full_match(trim(f[1]), '[+-]?[0-9]+') OR TRY_CAST(trim(f[1]) AS BIGINT) IS NULL THEN 'bad_id'
                  END AS reason FROM f),
records AS (SELECT file_name, line_no, received_at, TRY_CAST(trim(f[1]) AS BIGINT) AS movie_id,
                   nullif(f[2], '') AS title,
                   nullif(f[3], '') AS genres
            FROM chk WHERE reason IS NULL),
win AS (SELECT movie_id, title, genres, received_at FROM (
          SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
          FROM records) WHERE rn = 1),
steps AS (SELECT movie_id, title, genres, CAST(NULL AS TIMESTAMP) AS received_at, CAST(NULL AS VARCHAR) AS file_name,
                 CAST(NULL AS INTEGER) AS line_no, 0 AS origin FROM movies
          UNION ALL
          SELECT movie_id, title, genres, received_at, file_name, line_no, 1 AS origin FROM records),
o AS (SELECT *, row_number() OVER w AS step,
             lag(title) OVER w AS prev_title, lag(genres) OVER w AS prev_genres
      FROM steps WINDOW w AS (PARTITION BY movie_id ORDER BY origin, received_at, file_name, line_no)),
v AS (SELECT * FROM o WHERE step = 1 OR title IS DISTINCT FROM prev_title OR genres IS DISTINCT FROM prev_genres)
SELECT movie_id, (row_number() OVER w - 1)::INTEGER AS version, title, genres, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, lead(movie_id) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY movie_id ORDER BY origin, received_at, file_name, line_no)
