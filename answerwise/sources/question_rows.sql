-- Distinct events whose label is not -1; unknown labels stay.
SELECT DISTINCT row_id, user_id, content_id, answered_correctly, ts
FROM interactions WHERE answered_correctly IS DISTINCT FROM -1
