-- Top 10 unrated catalog movies per known user from stored factors.
WITH f AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64),
users AS (SELECT DISTINCT user_id FROM ratings WHERE user_id IN (SELECT id FROM f)),
items AS (SELECT id AS movie_id, v FROM f WHERE id IN (SELECT movie_id FROM movies)),
seen AS (SELECT DISTINCT user_id, movie_id FROM ratings),
sc AS (SELECT u.user_id, i.movie_id, round(list_dot_product(fu.v, i.v), 6) AS score
       FROM users u JOIN f fu ON fu.id = u.user_id, items i
       WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.movie_id = i.movie_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS position FROM sc)
SELECT user_id, position::INTEGER AS position, movie_id, score FROM r WHERE position <= 10
