-- MLlib regParam equivalent to each C of the logistic family, per fold.
WITH ev AS (SELECT DISTINCT * FROM interactions),
t AS (SELECT w.fold, ev.answered_correctly AS label FROM ev
      JOIN cv_windows w ON ev.ts >= w.train_from AND ev.ts < w.valid_from
      WHERE ev.answered_correctly IN (0, 1)),
c AS (SELECT fold, label, count(*) AS rows FROM t GROUP BY fold, label),
wt AS (SELECT fold, rows * (sum(rows) OVER (PARTITION BY fold))::DOUBLE / (2 * rows) AS part FROM c),
tot AS (SELECT fold, sum(part) AS total_weight FROM wt GROUP BY fold)
SELECT fold, c.c, total_weight, 1.0 / (c.c * total_weight) AS reg
FROM tot, (VALUES (100.0::DOUBLE), (10.0), (1.0), (0.1), (0.01)) AS c(c)
