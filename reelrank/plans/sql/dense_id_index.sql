-- Dense 0-based indexes of user and movie ids.
SELECT 'user' AS side, id, (row_number() OVER (ORDER BY id) - 1)::INTEGER AS dense_id
FROM (SELECT DISTINCT user_id AS id FROM ratings)
UNION ALL
SELECT 'movie' AS side, id, (row_number() OVER (ORDER BY id) - 1)::INTEGER AS dense_id
FROM (SELECT DISTINCT movie_id AS id FROM ratings)
