-- Daily on-time attempts, correct answers, accuracy and late rows by UTC event day.
WITH q AS (SELECT DISTINCT * FROM interactions WHERE answered_correctly IN (0, 1)),
c AS (SELECT CAST(floor(epoch(ts) / 86400) AS INTEGER) AS day_no,
             epoch(ingested_at) < (floor(epoch(ts) / 86400) + 3) * 86400 AS on_time,
             answered_correctly AS label FROM q)
SELECT DATE '1970-01-01' + day_no AS day,
       count(*) FILTER (WHERE on_time) AS attempts,
       count(*) FILTER (WHERE on_time AND label = 1) AS correct,
       (count(*) FILTER (WHERE on_time AND label = 1))::DOUBLE / nullif(count(*) FILTER (WHERE on_time), 0) AS accuracy,
       count(*) FILTER (WHERE NOT on_time) AS late_dropped
FROM c GROUP BY day_no
