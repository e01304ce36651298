-- Rejected title requests with their reason.
WITH m AS (SELECT r.request_id, mv.movie_id, mv.title FROM title_requests r JOIN movies mv
        ON r.query IS NOT NULL AND r.query <> '' AND mv.title IS NOT NULL
       AND contains(lower(mv.title), lower(r.query))),
c AS (SELECT request_id, count(*) AS cnt FROM m GROUP BY request_id)
SELECT * FROM (SELECT r.request_id,
       CASE WHEN r.query IS NULL OR r.query = '' THEN 'no_query'
            WHEN coalesce(r.k, 10) < 1 THEN 'bad_k'
            WHEN coalesce(c.cnt, 0) = 0 THEN 'no_match'
            WHEN coalesce(r.choice, 1) < 1 OR coalesce(r.choice, 1) > c.cnt THEN 'bad_choice'
            ELSE 'ok' END AS status,
       coalesce(r.k, 10)::INTEGER AS k_used, coalesce(c.cnt, 0)::BIGINT AS match_count
FROM title_requests r LEFT JOIN c USING (request_id)) WHERE status <> 'ok'
