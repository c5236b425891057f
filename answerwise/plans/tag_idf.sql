-- Tag vocabulary with document frequency and smoothed idf.
WITH recs AS (SELECT DISTINCT question_id, bundle_id, correct_answer, section, tags FROM questions),
cat AS (SELECT question_id AS content_id, any_value(tags) AS tags FROM recs WHERE question_id IS NOT NULL
        GROUP BY question_id HAVING count(*) = 1),
tok AS (SELECT content_id, regexp_extract_all(lower(coalesce(tags, '')), '[\p{L}\p{N}_]{2,}') AS tokens FROM cat),
n AS (SELECT count(*) AS n FROM tok),
terms AS (SELECT DISTINCT content_id, unnest(tokens) AS term FROM tok)
SELECT term, count(*) AS df, ln((1 + any_value(n.n)) / (1 + count(*))) + 1 AS idf
FROM terms, n GROUP BY term
