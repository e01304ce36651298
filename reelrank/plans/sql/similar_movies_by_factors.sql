-- Ten most similar catalog movies by factor cosine.
WITH f AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
items AS (SELECT id AS movie_id, v, sqrt(list_dot_product(v, v)) AS nv FROM f
          WHERE id IN (SELECT movie_id FROM movies) AND list_dot_product(v, v) > 0),
sc AS (SELECT a.movie_id, b.movie_id AS neighbor_id, round(list_dot_product(a.v, b.v) / (a.nv * b.nv), 6) AS cosine
       FROM items a JOIN items b ON a.movie_id <> b.movie_id),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC, neighbor_id) AS position FROM sc)
SELECT movie_id, position::INTEGER AS position, neighbor_id, cosine FROM r WHERE position <= 10
