-- The response that counts for each task step.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, target, post_date, cycle, kind, step
                                        ORDER BY attempt DESC, archived_at DESC, response_id DESC) AS rn FROM r)
SELECT run_id, target, post_date, cycle, kind, step, response_id, attempt, status FROM ranked WHERE rn = 1
