-- Each user's three favourite genres.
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
per_genre AS (SELECT c.user_id, g.genre, count(*)::BIGINT AS ratings, avg(c.rating) AS mean_rating
              FROM clean c JOIN genres g USING (movie_id) GROUP BY c.user_id, g.genre),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ratings DESC, mean_rating DESC, genre) AS position
           FROM per_genre)
SELECT user_id, CAST(position AS INTEGER) AS position, genre, ratings, mean_rating FROM ranked WHERE position <= 3
