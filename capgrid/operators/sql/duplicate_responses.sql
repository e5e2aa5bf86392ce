-- response_ids stored more than once, and whether their rows are identical.
SELECT response_id, count(*) AS copies, count(DISTINCT responses) = 1 AS identical
FROM responses GROUP BY response_id HAVING count(*) > 1
