-- Attempts and mean correctness per question over distinct question rows.
WITH q AS (SELECT DISTINCT * FROM interactions WHERE answered_correctly IS DISTINCT FROM -1)
SELECT content_id,
       count(*) FILTER (WHERE answered_correctly IN (0, 1)) AS question_count,
       avg(CASE WHEN answered_correctly IN (0, 1) THEN answered_correctly::DOUBLE END) AS question_mean
FROM q WHERE content_id IS NOT NULL GROUP BY content_id
