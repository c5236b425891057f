-- Events delivered more than once.
SELECT row_id, count(*) AS copies, any_value(user_id) AS user_id, any_value(ingested_at) AS ingested_at
FROM interactions GROUP BY row_id HAVING count(*) >= 2
