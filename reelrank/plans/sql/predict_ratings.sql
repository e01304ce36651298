-- Predictions of stored factors for usable ratings.
WITH f AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64)
SELECT r.user_id, r.movie_id, r.rating, list_dot_product(u.v, m.v) AS prediction
FROM ratings r JOIN f u ON u.id = r.user_id JOIN f m ON m.id = r.movie_id
WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)
