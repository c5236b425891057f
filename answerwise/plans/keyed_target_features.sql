-- Fold 1 validation question rows with the (user_id, content_id) count and mean learned on fold 1 train.
WITH ev AS (SELECT DISTINCT * FROM interactions WHERE answered_correctly IS DISTINCT FROM -1),
w AS (SELECT * FROM cv_windows WHERE fold = 1),
tr AS (SELECT ev.* FROM ev, w WHERE ev.ts >= w.train_from AND ev.ts < w.valid_from),
va AS (SELECT ev.* FROM ev, w WHERE ev.ts >= w.valid_from AND ev.ts < w.valid_until),
st AS (SELECT user_id, content_id,
              count(*) FILTER (WHERE answered_correctly IN (0, 1)) AS n,
              avg(CASE WHEN answered_correctly IN (0, 1) THEN answered_correctly::DOUBLE END) AS m
       FROM tr GROUP BY ALL)
SELECT va.row_id, coalesce(st.n, 0) AS key_count, coalesce(st.m, 0.5) AS key_mean
FROM va LEFT JOIN st USING (user_id, content_id)
