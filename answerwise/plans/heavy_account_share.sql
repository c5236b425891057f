-- Share of accounts, events and labels held by accounts above a share of all events.
WITH e AS (SELECT DISTINCT row_id, user_id, answered_correctly AS y FROM interactions),
a AS (SELECT user_id, count(*) AS n, count(*) FILTER (y IN (0, 1)) AS labels FROM e GROUP BY user_id),
t AS (SELECT sum(n) AS n, sum(labels) AS labels, count(user_id) AS accounts FROM a),
m AS (SELECT CAST(unnest([1, 10, 50]) AS INTEGER) AS per_mille),
h AS (SELECT per_mille, count(a.user_id) AS accounts, coalesce(sum(a.n), 0) AS n, coalesce(sum(a.labels), 0) AS labels
      FROM m CROSS JOIN t LEFT JOIN a ON a.user_id IS NOT NULL AND a.n * 1000 > t.n * per_mille GROUP BY per_mille)
SELECT per_mille, h.accounts, CAST(h.accounts AS DOUBLE) / nullif(t.accounts, 0) AS user_share,
       CAST(h.n AS DOUBLE) / nullif(t.n, 0) AS row_share, CAST(h.labels AS DOUBLE) / nullif(t.labels, 0) AS label_share
FROM h CROSS JOIN t
