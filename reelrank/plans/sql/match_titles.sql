-- Title matches of every request.
WITH m AS (SELECT r.request_id, mv.movie_id, mv.title FROM title_requests r JOIN movies mv
        ON r.query IS NOT NULL AND r.query <> '' AND mv.title IS NOT NULL
       AND contains(lower(mv.title), lower(r.query)))
SELECT request_id, movie_id, title FROM m
