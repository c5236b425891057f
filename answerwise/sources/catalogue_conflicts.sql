-- Catalogue ids whose exported records disagree.
WITH recs AS (SELECT question_id, bundle_id, correct_answer, section, tags, count(*) AS n
              FROM questions GROUP BY ALL)
SELECT question_id, count(*) AS records, sum(n)::BIGINT AS rows
FROM recs WHERE question_id IS NOT NULL GROUP BY question_id HAVING count(*) >= 2
