-- Fold and split sizes with cold-start users and questions on validation.
WITH ev AS (SELECT DISTINCT * FROM interactions),
r AS (SELECT w.fold, CASE WHEN ev.ts < w.valid_from THEN 'train' ELSE 'valid' END AS split, ev.*
      FROM ev JOIN cv_windows w ON ev.ts >= w.train_from AND ev.ts < w.valid_until),
lab AS (SELECT * FROM r WHERE answered_correctly IN (0, 1)),
s AS (SELECT fold, split, count(*) AS events,
             count(*) FILTER (WHERE answered_correctly IN (0, 1)) AS labelled,
             count(*) FILTER (WHERE answered_correctly = 1) AS correct,
             count(DISTINCT CASE WHEN answered_correctly IN (0, 1) THEN user_id END) AS users
      FROM r GROUP BY fold, split),
nu AS (SELECT v.fold, count(DISTINCT v.user_id) AS new_users FROM lab v
       WHERE v.split = 'valid' AND v.user_id IS NOT NULL AND NOT EXISTS
         (SELECT 1 FROM lab t WHERE t.split = 'train' AND t.fold = v.fold AND t.user_id = v.user_id)
       GROUP BY v.fold),
nq AS (SELECT v.fold, count(DISTINCT v.content_id) AS new_questions FROM lab v
       WHERE v.split = 'valid' AND v.content_id IS NOT NULL AND NOT EXISTS
         (SELECT 1 FROM lab t WHERE t.split = 'train' AND t.fold = v.fold AND t.content_id = v.content_id)
       GROUP BY v.fold)
SELECT s.fold, s.split, s.events, s.labelled, s.correct, s.users,
       CASE WHEN s.split = 'valid' THEN coalesce(nu.new_users, 0) END AS new_users,
       CASE WHEN s.split = 'valid' THEN coalesce(nq.new_questions, 0) END AS new_questions
FROM s LEFT JOIN nu USING (fold) LEFT JOIN nq USING (fold)
