-- Validation RMSE of truncated stored factors.
WITH f AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
usable AS (SELECT *, ('0x' || substr(md5(concat_ws(':', '42', user_id, movie_id)), 1, 8))::BIGINT / 4294967296.0 AS h FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
labelled AS (SELECT user_id, movie_id, rating, CASE WHEN h < 0.6 THEN 'train' WHEN h < 0.8 THEN 'validation' ELSE 'test' END AS split
             FROM usable),
cells AS (SELECT * FROM (VALUES (0, 8), (1, 16), (2, 32), (3, 64)) t(grid_index, dims)),
p AS (SELECT c.grid_index, c.dims, (list_dot_product(u.v[1:c.dims], m.v[1:c.dims]) - l.rating) ^ 2 AS se
      FROM labelled l JOIN f u ON u.id = l.user_id JOIN f m ON m.id = l.movie_id, cells c WHERE l.split = 'validation'),
agg AS (SELECT c.grid_index, c.dims, count(p.se) AS scored_pairs, sqrt(avg(p.se)) AS rmse
        FROM cells c LEFT JOIN p USING (grid_index, dims) GROUP BY c.grid_index, c.dims),
best AS (SELECT grid_index FROM agg WHERE rmse IS NOT NULL ORDER BY rmse, grid_index LIMIT 1)
SELECT grid_index::INTEGER AS grid_index, dims::INTEGER AS dims, scored_pairs::BIGINT AS scored_pairs, rmse,
       grid_index IN (SELECT grid_index FROM best) AS is_best FROM agg
