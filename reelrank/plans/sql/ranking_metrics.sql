-- Precision, recall and NDCG at 10 per user on the test split.
WITH f AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
usable AS (SELECT *, ('0x' || substr(md5(concat_ws(':', '42', user_id, movie_id)), 1, 8))::BIGINT / 4294967296.0 AS h FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
labelled AS (SELECT user_id, movie_id, rating, CASE WHEN h < 0.6 THEN 'train' WHEN h < 0.8 THEN 'validation' ELSE 'test' END AS split
             FROM usable),
items AS (SELECT id AS movie_id, v FROM f WHERE id IN (SELECT movie_id FROM movies)),
rel AS (SELECT DISTINCT user_id, movie_id FROM labelled WHERE split = 'test' AND rating >= 4.0
        AND movie_id IN (SELECT movie_id FROM items)),
rc AS (SELECT user_id, count(*) AS relevant FROM rel WHERE user_id IN (SELECT id FROM f) GROUP BY user_id),
tr AS (SELECT DISTINCT user_id, movie_id FROM labelled WHERE split = 'train'),
sc AS (SELECT rc.user_id, i.movie_id, list_dot_product(fu.v, i.v) AS pred
       FROM rc JOIN f fu ON fu.id = rc.user_id, items i
       WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.user_id = rc.user_id AND tr.movie_id = i.movie_id)),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pred DESC, movie_id) AS p FROM sc) WHERE p <= 10),
h AS (SELECT t.user_id, count(*) AS hits, sum(1.0 / log2(t.p + 1)) AS dcg FROM top t JOIN rel USING (user_id, movie_id) GROUP BY t.user_id)
SELECT rc.user_id, rc.relevant::BIGINT AS relevant, coalesce(h.hits, 0)::BIGINT AS hits,
       coalesce(h.hits, 0) / 10.0 AS precision_at_10, coalesce(h.hits, 0) / rc.relevant AS recall_at_10,
       coalesce(h.dcg, 0) / (SELECT sum(1.0 / log2(i + 1)) FROM range(1, least(10, rc.relevant) + 1) t(i)) AS ndcg_at_10
FROM rc LEFT JOIN h USING (user_id)
