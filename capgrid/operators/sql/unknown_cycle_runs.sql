-- Known-source runs asking for a cycle code their source does not define.
WITH r AS (SELECT DISTINCT * FROM runs),
ex AS (SELECT source, min(exchange) AS exchange FROM pipelines GROUP BY source),
res AS (SELECT r.run_id, r.source,
               CASE WHEN ex.exchange = 'form_tsv' THEN NULL ELSE coalesce(r.cycle, 1) END::INTEGER AS cycle
        FROM r JOIN ex USING (source))
SELECT run_id, source, cycle FROM res
WHERE cycle IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cycle_codes c WHERE c.source = res.source AND c.cycle = res.cycle)
