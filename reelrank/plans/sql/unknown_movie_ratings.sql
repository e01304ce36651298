-- Movie ids referenced by ratings but missing from the catalog.
SELECT movie_id, count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS users,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
