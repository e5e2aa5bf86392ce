-- Hours from the start of the gas day to the report fetch, per source.
WITH r AS (SELECT DISTINCT ON (response_id) source,
                  epoch_us(fetched_at - CAST(post_date AS TIMESTAMP)) / 3600000000.0 AS lag
           FROM responses
           WHERE kind = 'report' AND error IS NULL AND status < 400 AND octet_length(body) > 0
             AND post_date IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY lag) AS rk,
                  count(*) OVER (PARTITION BY source) AS n FROM r)
SELECT source, any_value(n) AS reports, min(lag) AS min_hours,
       max(CASE WHEN rk = greatest(1, ceil(n / 2.0)) THEN lag END) AS median_hours, max(lag) AS max_hours
FROM ranked GROUP BY source
