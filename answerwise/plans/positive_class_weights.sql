-- Fold 1 labelled training rows, correct answers weighted 2.
WITH ev AS (SELECT DISTINCT * FROM interactions), w AS (SELECT * FROM cv_windows WHERE fold = 1)
SELECT ev.row_id, ev.answered_correctly AS label,
       CASE WHEN ev.answered_correctly = 1 THEN 2.0 ELSE 1.0 END AS weight
FROM ev, w WHERE ev.ts >= w.train_from AND ev.ts < w.valid_from AND ev.answered_correctly IN (0, 1)
