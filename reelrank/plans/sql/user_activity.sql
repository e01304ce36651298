-- Clean rating profile per user.
WITH valid AS (SELECT r.* FROM ratings r
            WHERE r.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND NOT isnan(r.rating)
              AND r.rated_at IS NOT NULL AND r.rated_at <= r.loaded_at
              AND r.movie_id IN (SELECT movie_id FROM movies)),
clean AS (SELECT user_id, movie_id, rating, rated_at, loaded_at FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                         ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn
            FROM valid) WHERE rn = 1),
rr AS (SELECT user_id, count(*) AS movies_rerated FROM (
         SELECT user_id, movie_id FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM valid)
         GROUP BY user_id, movie_id HAVING count(*) > 1) GROUP BY user_id)
SELECT c.user_id, count(*)::BIGINT AS ratings, avg(rating) AS mean_rating, min(rated_at) AS first_rated_at,
       max(rated_at) AS last_rated_at, coalesce(any_value(rr.movies_rerated), 0)::BIGINT AS movies_rerated
FROM clean c LEFT JOIN rr USING (user_id) GROUP BY c.user_id
