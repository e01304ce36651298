-- RMSE of stored factors per split.
WITH f AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
usable AS (SELECT *, ('0x' || substr(md5(concat_ws(':', '42', user_id, movie_id)), 1, 8))::BIGINT / 4294967296.0 AS h FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
labelled AS (SELECT user_id, movie_id, rating, CASE WHEN h < 0.6 THEN 'train' WHEN h < 0.8 THEN 'validation' ELSE 'test' END AS split
             FROM usable),
p AS (SELECT l.split, (list_dot_product(u.v, m.v) - l.rating) ^ 2 AS se FROM labelled l
      JOIN f u ON u.id = l.user_id JOIN f m ON m.id = l.movie_id),
names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) t(split)),
parts AS (SELECT n.split, (SELECT count(*) FROM labelled l WHERE l.split = n.split) AS rows,
                 (SELECT count(*) FROM p WHERE p.split = n.split) AS scored_pairs,
                 (SELECT sum(se) FROM p WHERE p.split = n.split) AS sse FROM names n),
allp AS (SELECT * FROM parts UNION ALL SELECT 'all', sum(rows), sum(scored_pairs), sum(sse) FROM parts)
SELECT split, rows::BIGINT AS rows, scored_pairs::BIGINT AS scored_pairs,
       CASE WHEN scored_pairs > 0 THEN sqrt(sse / scored_pairs) END AS rmse FROM allp
