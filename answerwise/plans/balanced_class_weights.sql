-- Class-balancing weights n / (2 * rows of the label) per fold.
WITH ev AS (SELECT DISTINCT * FROM interactions),
t AS (SELECT w.fold, ev.answered_correctly AS label FROM ev
      JOIN cv_windows w ON ev.ts >= w.train_from AND ev.ts < w.valid_from
      WHERE ev.answered_correctly IN (0, 1)),
c AS (SELECT fold, label, count(*) AS rows FROM t GROUP BY fold, label)
SELECT fold, label, rows, (sum(rows) OVER (PARTITION BY fold))::DOUBLE / (2 * rows) AS weight FROM c
