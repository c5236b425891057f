-- Labels with lost ones filled in from the answer key.
WITH keys AS (SELECT question_id AS content_id, min(correct_answer) AS k FROM questions
              WHERE correct_answer BETWEEN 0 AND 3 GROUP BY question_id HAVING count(DISTINCT correct_answer) = 1),
a AS (SELECT DISTINCT row_id, content_id, user_answer, answered_correctly FROM interactions WHERE content_type_id = 0),
c AS (SELECT row_id, CASE WHEN answered_correctly IN (0, 1) THEN answered_correctly END AS given,
             CASE WHEN user_answer BETWEEN 0 AND 3 THEN (user_answer = k)::INTEGER END AS checked
      FROM a LEFT JOIN keys USING (content_id))
SELECT row_id, coalesce(given, checked) AS label,
       CASE WHEN given <> checked THEN 'contradicted' WHEN given IS NOT NULL THEN 'given'
            WHEN checked IS NOT NULL THEN 'recovered' ELSE 'lost' END AS outcome
FROM c
