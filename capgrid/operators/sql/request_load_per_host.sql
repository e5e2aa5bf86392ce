-- Fetches and failed fetches per web host and clock hour.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses)
SELECT p.host, date_trunc('hour', r.fetched_at) AS hour, count(*) AS fetches,
       count(*) FILTER (WHERE r.error IS NOT NULL OR r.status IS NULL OR r.status >= 400) AS failed
FROM r JOIN pipelines p ON p.source = r.source AND p.target = r.target
GROUP BY ALL
