-- Usable catalogue: ids with exactly one distinct record, renamed content_id.
WITH recs AS (SELECT DISTINCT question_id, bundle_id, correct_answer, section, tags FROM questions),
ok AS (SELECT question_id FROM recs WHERE question_id IS NOT NULL GROUP BY question_id HAVING count(*) = 1)
SELECT r.question_id AS content_id, r.bundle_id, r.correct_answer, r.section, r.tags
FROM recs r JOIN ok USING (question_id)
