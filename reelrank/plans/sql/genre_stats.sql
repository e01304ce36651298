-- Catalog size, rating volume, mean and raters per genre.
WITH valid AS (SELECT r.* FROM ratings r
            WHERE r.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND NOT isnan(r.rating)
              AND r.rated_at IS NOT NULL AND r.rated_at <= r.loaded_at
              AND r.movie_id IN (SELECT movie_id FROM movies)),
clean AS (SELECT user_id, movie_id, rating, rated_at, loaded_at FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                         ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn
            FROM valid) WHERE rn = 1),
genres AS (SELECT DISTINCT movie_id, g AS genre FROM (
              SELECT movie_id, lower(regexp_replace(unnest(string_split(genres, '|')), '^\s+|\s+$', '', 'g')) AS g
              FROM movies WHERE genres IS NOT NULL) WHERE g <> '' AND g <> '(no genres listed)'),
cat AS (SELECT genre, count(*) AS movies FROM genres GROUP BY genre),
rt AS (SELECT g.genre, count(*) AS ratings, avg(c.rating) AS mean_rating, count(DISTINCT c.user_id) AS raters
       FROM clean c JOIN genres g USING (movie_id) GROUP BY g.genre)
SELECT cat.genre, cat.movies::BIGINT AS movies, coalesce(rt.ratings, 0)::BIGINT AS ratings, rt.mean_rating,
       coalesce(rt.raters, 0)::BIGINT AS raters FROM cat LEFT JOIN rt USING (genre)
