-- Attempts of each task step and whether the last one succeeded.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, target, post_date, cycle, kind, step
                                        ORDER BY attempt DESC, archived_at DESC, response_id DESC) AS rn FROM r)
SELECT run_id, target, post_date, cycle, kind, step,
       max(attempt)::INTEGER AS attempts, count(*) AS fetches,
       max(CASE WHEN rn = 1 THEN status END) AS final_status,
       bool_or(rn = 1 AND coalesce(error IS NULL AND status < 400 AND octet_length(body) > 0, false)) AS succeeded,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM ranked GROUP BY run_id, target, post_date, cycle, kind, step
