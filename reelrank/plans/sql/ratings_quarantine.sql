-- Raw ratings failing validation, with the first failing reason.
WITH r AS (SELECT r.*, CASE
    WHEN r.rating IS NULL OR isnan(r.rating) OR r.rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
    WHEN r.rated_at IS NULL THEN 'no_time'
    WHEN r.rated_at > r.loaded_at THEN 'future_time'
    WHEN r.movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS reason FROM ratings r)
SELECT * FROM r WHERE reason IS NOT NULL
