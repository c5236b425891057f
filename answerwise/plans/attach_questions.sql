-- Catalogue columns on every distinct question row; uncatalogued questions keep nulls.
WITH recs AS (SELECT DISTINCT question_id, bundle_id, correct_answer, section, tags FROM questions),
cat AS (SELECT question_id AS content_id, any_value(bundle_id) AS bundle_id, any_value(section) AS section,
               any_value(tags) AS tags
        FROM recs WHERE question_id IS NOT NULL GROUP BY question_id HAVING count(*) = 1),
q AS (SELECT DISTINCT row_id, content_id, answered_correctly FROM interactions
      WHERE answered_correctly IS DISTINCT FROM -1)
SELECT q.row_id, q.content_id, q.answered_correctly, cat.bundle_id, cat.section, cat.tags
FROM q LEFT JOIN cat USING (content_id)
