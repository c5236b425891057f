-- Distinct events that pass validation.
SELECT DISTINCT * FROM interactions
WHERE content_type_id IN (0, 1)
  AND (answered_correctly IS NULL OR answered_correctly IN (-1, 0, 1))
  AND NOT (content_type_id = 1 AND answered_correctly IS NOT NULL AND answered_correctly <> -1)
  AND NOT (content_type_id = 0 AND answered_correctly IS NOT DISTINCT FROM -1)
