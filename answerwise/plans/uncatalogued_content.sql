-- Question content ids with no usable catalogue entry.
WITH recs AS (SELECT DISTINCT question_id, bundle_id, correct_answer, section, tags FROM questions),
cat AS (SELECT question_id AS content_id FROM recs WHERE question_id IS NOT NULL
        GROUP BY question_id HAVING count(*) = 1),
q AS (SELECT DISTINCT row_id, content_id, user_id FROM interactions
      WHERE answered_correctly IS DISTINCT FROM -1)
SELECT content_id, count(*) AS attempts, count(DISTINCT user_id) AS users
FROM q WHERE content_id NOT IN (SELECT content_id FROM cat) GROUP BY content_id
