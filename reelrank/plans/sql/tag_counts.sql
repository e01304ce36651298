-- Rows, users and last time per movie and normalized tag.
WITH t AS (SELECT movie_id, user_id, tagged_at, trim(regexp_replace(lower(nfc_normalize(tag)), '\s+', ' ', 'g')) AS tag
           FROM tags WHERE tag IS NOT NULL)
SELECT movie_id, tag, count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS users, max(tagged_at) AS last_tagged_at
FROM t WHERE tag <> '' GROUP BY movie_id, tag
