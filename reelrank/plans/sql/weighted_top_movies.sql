-- Top 100 movies by vote-weighted mean rating.
WITH valid AS (SELECT r.* FROM ratings r
            WHERE r.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND NOT isnan(r.rating)
              AND r.rated_at IS NOT NULL AND r.rated_at <= r.loaded_at
              AND r.movie_id IN (SELECT movie_id FROM movies)),
clean AS (SELECT user_id, movie_id, rating, rated_at, loaded_at FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                         ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn
            FROM valid) WHERE rn = 1),
pm AS (SELECT movie_id, count(*) AS v, avg(rating) AS r FROM clean GROUP BY movie_id),
sc AS (SELECT movie_id, v, r, round((v * r + 50 * (SELECT avg(rating) FROM clean)) / (v + 50), 6) AS score FROM pm),
rk AS (SELECT *, row_number() OVER (ORDER BY score DESC, movie_id) AS position FROM sc)
SELECT position::INTEGER AS position, rk.movie_id, mv.title, v::BIGINT AS ratings, r AS mean_rating, score
FROM rk LEFT JOIN movies mv USING (movie_id) WHERE position <= 100
