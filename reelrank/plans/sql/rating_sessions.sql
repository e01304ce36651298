-- Rating sessions split by 30 minutes of inactivity.
WITH valid AS (SELECT r.* FROM ratings r
            WHERE r.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND NOT isnan(r.rating)
              AND r.rated_at IS NOT NULL AND r.rated_at <= r.loaded_at
              AND r.movie_id IN (SELECT movie_id FROM movies)),
ev AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM valid),
g AS (SELECT *, CASE WHEN lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) IS NULL
                       OR rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts FROM ev),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY rated_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*)::BIGINT AS events,
       count(DISTINCT movie_id)::BIGINT AS movies FROM s GROUP BY user_id, sid
