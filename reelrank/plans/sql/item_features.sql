-- Feature text of every movie.
SELECT movie_id, title, concat_ws(' ', title, genres) AS features FROM movies
