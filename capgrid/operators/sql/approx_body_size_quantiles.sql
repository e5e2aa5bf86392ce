-- Body size at ranks ceil(0.5 n), ceil(0.9 n) and ceil(0.99 n) per source and kind.
WITH r AS (SELECT DISTINCT ON (response_id) source, kind, octet_length(body) AS size FROM responses
           WHERE error IS NULL AND status < 400 AND octet_length(body) > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source, kind ORDER BY size) AS rk,
                  count(*) OVER (PARTITION BY source, kind) AS n FROM r)
SELECT source, kind, any_value(n) AS n,
       max(CASE WHEN rk = greatest(1, ceil(0.5 * n)) THEN size END)::BIGINT AS p50,
       max(CASE WHEN rk = greatest(1, ceil(0.9 * n)) THEN size END)::BIGINT AS p90,
       max(CASE WHEN rk = greatest(1, ceil(0.99 * n)) THEN size END)::BIGINT AS p99
FROM ranked GROUP BY source, kind
