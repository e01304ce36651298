-- Size and density of the rating matrix.
WITH valid AS (SELECT r.* FROM ratings r
            WHERE r.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND NOT isnan(r.rating)
              AND r.rated_at IS NOT NULL AND r.rated_at <= r.loaded_at
              AND r.movie_id IN (SELECT movie_id FROM movies)),
clean AS (SELECT user_id, movie_id, rating, rated_at, loaded_at FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                         ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn
            FROM valid) WHERE rn = 1)
SELECT (SELECT count(*) FROM ratings)::BIGINT AS raw_rows, count(*)::BIGINT AS clean_rows,
       count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT movie_id)::BIGINT AS rated_movies,
       CASE WHEN count(DISTINCT user_id) > 0 AND count(DISTINCT movie_id) > 0
            THEN count(*) / (count(DISTINCT user_id) * count(DISTINCT movie_id)) END AS density,
       (SELECT count(*) FROM movies)::BIGINT AS catalog_movies,
       (SELECT count(*) FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM clean))::BIGINT AS unrated_movies
FROM clean
