-- Body sizes per source and kind.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses WHERE body IS NOT NULL)
SELECT source, kind, count(*) AS responses, sum(octet_length(body))::BIGINT AS total_bytes,
       min(octet_length(body))::BIGINT AS min_bytes, max(octet_length(body))::BIGINT AS max_bytes,
       sum(octet_length(body)) / count(*) AS mean_bytes
FROM r GROUP BY source, kind
