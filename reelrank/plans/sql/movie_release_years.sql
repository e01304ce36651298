-- Name and release year of every title.
WITH t AS (SELECT movie_id, regexp_replace(title, '\s+$', '') AS t FROM movies),
p AS (SELECT movie_id, t, regexp_matches(t, '(?s)^(.*)\(([0-9]{4})(-[0-9]{4})?\)$') AS has_year FROM t)
SELECT movie_id,
       regexp_replace(CASE WHEN has_year THEN regexp_extract(t, '(?s)^(.*)\(([0-9]{4})(-[0-9]{4})?\)$', 1) ELSE t END,
                      '^\s+|\s+$', '', 'g') AS name,
       CASE WHEN has_year THEN CAST(regexp_extract(t, '(?s)^(.*)\(([0-9]{4})(-[0-9]{4})?\)$', 2) AS INTEGER) END AS year
FROM p
