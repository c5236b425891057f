-- Success rate per learner in which an answer loses half its weight every seven days before the latest one.
WITH a AS (SELECT DISTINCT row_id, user_id, ts, answered_correctly AS y FROM interactions
           WHERE answered_correctly IN (0, 1) AND user_id IS NOT NULL),
w AS (SELECT user_id, ts, y,
             pow(0.5, (epoch_us(max(ts) OVER (PARTITION BY user_id)) - epoch_us(ts)) / 604800000000.0) AS weight FROM a)
SELECT user_id, count(*) AS answers, max(ts) AS last_ts, sum(weight) AS decayed_count,
       sum(weight * y) / sum(weight) AS decayed_rate
FROM w GROUP BY user_id
