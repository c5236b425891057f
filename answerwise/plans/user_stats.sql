-- Attempts and mean correctness per user over distinct question rows.
WITH q AS (SELECT DISTINCT * FROM interactions WHERE answered_correctly IS DISTINCT FROM -1)
SELECT user_id,
       count(*) FILTER (WHERE answered_correctly IN (0, 1)) AS user_count,
       avg(CASE WHEN answered_correctly IN (0, 1) THEN answered_correctly::DOUBLE END) AS user_mean
FROM q WHERE user_id IS NOT NULL GROUP BY user_id
