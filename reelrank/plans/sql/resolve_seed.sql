-- Match count and chosen seed per request.
WITH m AS (SELECT r.request_id, mv.movie_id, mv.title FROM title_requests r JOIN movies mv
        ON r.query IS NOT NULL AND r.query <> '' AND mv.title IS NOT NULL
       AND contains(lower(mv.title), lower(r.query))),
n AS (SELECT request_id, movie_id,
             row_number() OVER (PARTITION BY request_id ORDER BY movie_id) AS n,
             count(*) OVER (PARTITION BY request_id) AS cnt FROM m)
SELECT r.request_id, count(*)::BIGINT AS match_count, coalesce(r.choice, 1)::INTEGER AS choice_used,
       max(CASE WHEN n.n = coalesce(r.choice, 1) THEN n.movie_id END) AS seed_movie_id
FROM n JOIN title_requests r USING (request_id) GROUP BY r.request_id, r.choice
