-- Arrival delays per month of arrival.
WITH d AS (SELECT date_trunc('month', loaded_at)::DATE AS month,
                  floor((epoch_us(loaded_at) - epoch_us(rated_at)) / 1000000.0)::BIGINT AS delay
           FROM ratings WHERE rated_at IS NOT NULL),
s AS (SELECT month, count(*) AS rows, count(*) FILTER (WHERE delay > 86400) AS late_rows,
             count(*) FILTER (WHERE delay < 0) AS negative_rows, max(delay) AS max_delay_s FROM d GROUP BY month),
c AS (SELECT month, delay, sum(count(*)) OVER (PARTITION BY month ORDER BY delay) AS cum FROM d GROUP BY month, delay),
p AS (SELECT c.month, min(c.delay) AS p99 FROM c JOIN s USING (month) WHERE c.cum * 100 >= s.rows * 99 GROUP BY c.month)
SELECT s.month, s.rows::BIGINT AS rows, s.late_rows::BIGINT AS late_rows, s.negative_rows::BIGINT AS negative_rows,
       s.max_delay_s::BIGINT AS max_delay_s, p.p99::BIGINT AS p99_delay_s FROM s JOIN p USING (month)
