-- Success rate of each question by the UTC week of every learner's first exposure to it.
WITH e AS (SELECT DISTINCT row_id, ts, user_id, content_id, answered_correctly AS y FROM interactions
           WHERE answered_correctly IS DISTINCT FROM -1 AND user_id IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id, content_id ORDER BY ts, row_id) AS r FROM e),
w AS (SELECT content_id, CAST(date_trunc('week', ts) AS DATE) AS week, count(*) AS exposures,
             count(*) FILTER (y IN (0, 1)) AS labelled, avg(y) FILTER (y IN (0, 1)) AS success_rate
      FROM f WHERE r = 1 GROUP BY ALL),
b AS (SELECT content_id, arg_min(success_rate, week) AS base FROM w WHERE success_rate IS NOT NULL GROUP BY content_id)
SELECT w.*, success_rate - base AS drift FROM w LEFT JOIN b USING (content_id)
