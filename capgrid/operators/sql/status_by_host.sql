-- Responses per web host, fetch day and status class.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses)
SELECT p.host, CAST(r.fetched_at AS DATE) AS day,
       CASE WHEN r.status IS NULL THEN 'error' WHEN r.status < 300 THEN '2xx' WHEN r.status < 400 THEN '3xx'
            WHEN r.status < 500 THEN '4xx' ELSE '5xx' END AS status_class,
       count(*) AS responses
FROM r JOIN pipelines p ON p.source = r.source AND p.target = r.target
GROUP BY ALL
