-- Resolved runs with the name of their cycle code, when the source defines it.
WITH r AS (SELECT DISTINCT * FROM runs),
ex AS (SELECT source, min(exchange) AS exchange FROM pipelines GROUP BY source),
res AS (SELECT r.run_id, r.source,
               CASE WHEN ex.exchange = 'form_tsv' THEN NULL ELSE coalesce(r.cycle, 1) END::INTEGER AS cycle
        FROM r LEFT JOIN ex USING (source)),
cc AS (SELECT DISTINCT source, cycle, cycle_name FROM cycle_codes)
SELECT res.run_id, res.source, res.cycle, cc.cycle_name, cc.cycle_name IS NOT NULL AS known
FROM res LEFT JOIN cc ON cc.source = res.source AND cc.cycle = res.cycle
