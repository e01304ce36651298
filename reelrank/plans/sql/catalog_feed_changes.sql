-- Inserts and updates a feed would apply.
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
          FROM records) WHERE rn = 1)
SELECT w.movie_id,
       CASE WHEN mv.movie_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       mv.title AS old_title, w.title AS new_title, mv.genres AS old_genres, w.genres AS new_genres
FROM win w LEFT JOIN movies mv USING (movie_id)
WHERE mv.movie_id IS NULL OR w.title IS DISTINCT FROM mv.title OR w.genres IS DISTINCT FROM mv.genres
