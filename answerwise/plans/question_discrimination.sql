-- Correlation of each answer with the learner's mean success on all other questions.
WITH e AS (SELECT DISTINCT row_id, user_id, content_id, answered_correctly AS y FROM interactions
           WHERE user_id IS NOT NULL AND answered_correctly IN (0, 1)),
t AS (SELECT user_id, count(*) AS n, sum(y) AS s FROM e GROUP BY user_id),
p AS (SELECT user_id, content_id, count(*) AS pn, sum(y) AS ps FROM e GROUP BY user_id, content_id),
r AS (SELECT e.content_id, CASE WHEN n > pn THEN CAST(s - ps AS DOUBLE) / (n - pn) END AS rest,
             CASE WHEN n > pn THEN y END AS y
      FROM e JOIN t USING (user_id) JOIN p USING (user_id, content_id))
SELECT content_id, count(y) AS answers, avg(y) AS success_rate,
       CASE WHEN min(y) < max(y) AND min(rest) < max(rest) THEN corr(y, rest) END AS discrimination
FROM r GROUP BY content_id
