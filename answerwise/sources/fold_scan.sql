-- Question rows of fold 1, both splits.
WITH ev AS (SELECT DISTINCT * FROM interactions), w AS (SELECT * FROM cv_windows WHERE fold = 1)
SELECT CASE WHEN ev.ts < w.valid_from THEN 'train' ELSE 'valid' END AS split,
       ev.row_id, ev.user_id, ev.content_id, ev.answered_correctly, ev.ts
FROM ev JOIN w ON ev.ts >= w.train_from AND ev.ts < w.valid_until
WHERE ev.answered_correctly IS DISTINCT FROM -1
