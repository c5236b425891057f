-- Success on questions of each tag with and without an earlier lecture of that tag by the same learner.
WITH e AS (SELECT DISTINCT row_id, ts, user_id, content_id, content_type_id, answered_correctly AS y
           FROM interactions WHERE user_id IS NOT NULL),
cat AS (SELECT question_id, any_value(tags) AS tags
        FROM (SELECT DISTINCT question_id, bundle_id, correct_answer, section, tags FROM questions)
        WHERE question_id IS NOT NULL GROUP BY question_id HAVING count(*) = 1),
qt AS (SELECT DISTINCT question_id, unnest(regexp_split_to_array(tags, '[ \t\r\n]+')) AS piece FROM cat),
lt AS (SELECT DISTINCT tag FROM lectures),
a AS (SELECT lt.tag, e.y, EXISTS (SELECT 1 FROM e l JOIN lectures ON l.content_id = lecture_id
                                  WHERE l.content_type_id = 1 AND l.user_id = e.user_id AND lectures.tag = lt.tag
                                    AND (l.ts < e.ts OR (l.ts = e.ts AND l.row_id < e.row_id))) AS seen
      FROM e JOIN qt ON e.content_id = qt.question_id JOIN lt ON qt.piece = CAST(lt.tag AS VARCHAR)
      WHERE e.content_type_id = 0 AND e.y IN (0, 1))
SELECT tag, count(*) FILTER (seen) AS answers_with, avg(y) FILTER (seen) AS rate_with,
       count(*) FILTER (NOT seen) AS answers_without, avg(y) FILTER (NOT seen) AS rate_without,
       avg(y) FILTER (seen) - avg(y) FILTER (NOT seen) AS effect
FROM a GROUP BY tag
