-- Test rows lost to cold start.
WITH usable AS (SELECT *, ('0x' || substr(md5(concat_ws(':', '42', user_id, movie_id)), 1, 8))::BIGINT / 4294967296.0 AS h FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
labelled AS (SELECT user_id, movie_id, rating, CASE WHEN h < 0.6 THEN 'train' WHEN h < 0.8 THEN 'validation' ELSE 'test' END AS split
             FROM usable),
t AS (SELECT user_id IN (SELECT user_id FROM labelled WHERE split = 'train') AS su,
             movie_id IN (SELECT movie_id FROM labelled WHERE split = 'train') AS sm
      FROM labelled WHERE split = 'test')
SELECT count(*)::BIGINT AS test_rows, count(*) FILTER (WHERE su AND sm)::BIGINT AS kept_rows,
       count(*) FILTER (WHERE NOT su)::BIGINT AS new_user_rows, count(*) FILTER (WHERE NOT sm)::BIGINT AS new_movie_rows,
       count(*) FILTER (WHERE NOT su AND NOT sm)::BIGINT AS new_both_rows FROM t
