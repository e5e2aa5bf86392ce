-- Good reports byte-identical to the previous good report of the same target, day and cycle.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses
           WHERE kind = 'report' AND error IS NULL AND status < 400 AND octet_length(body) > 0),
o AS (SELECT response_id, target, post_date, cycle, body,
             lag(response_id) OVER w AS previous_response_id, lag(body) OVER w AS prev_body
      FROM r WINDOW w AS (PARTITION BY source, target, post_date, cycle ORDER BY fetched_at, response_id))
SELECT response_id, previous_response_id, target, post_date, cycle FROM o WHERE body = prev_body
