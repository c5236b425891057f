-- Attempts and success rate from strictly earlier question rows of the same content_id.
WITH q AS (SELECT DISTINCT row_id, content_id, ts, answered_correctly FROM interactions
           WHERE answered_correctly IS DISTINCT FROM -1),
r AS (SELECT row_id, content_id,
             sum(CASE WHEN answered_correctly IN (0, 1) THEN 1 ELSE 0 END) OVER w AS n,
             sum(CASE WHEN answered_correctly IN (0, 1) THEN answered_correctly ELSE 0 END) OVER w AS s
      FROM q WINDOW w AS (PARTITION BY content_id ORDER BY ts, row_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT row_id, content_id,
       CASE WHEN content_id IS NULL THEN 0 ELSE coalesce(n, 0) END::BIGINT AS prior_count,
       CASE WHEN content_id IS NULL OR coalesce(n, 0) = 0 THEN 0.5 ELSE s::DOUBLE / n END AS prior_mean
FROM r
