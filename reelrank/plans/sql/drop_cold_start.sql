-- Test rows whose user and movie occur in train.
WITH usable AS (SELECT *, ('0x' || substr(md5(concat_ws(':', '42', user_id, movie_id)), 1, 8))::BIGINT / 4294967296.0 AS h FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
labelled AS (SELECT user_id, movie_id, rating, CASE WHEN h < 0.6 THEN 'train' WHEN h < 0.8 THEN 'validation' ELSE 'test' END AS split
             FROM usable)
SELECT user_id, movie_id, rating FROM labelled t WHERE split = 'test'
  AND user_id IN (SELECT user_id FROM labelled WHERE split = 'train')
  AND movie_id IN (SELECT movie_id FROM labelled WHERE split = 'train')
