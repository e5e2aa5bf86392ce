-- Runs rejected before collection, with the first reason that applies.
WITH r AS (SELECT DISTINCT * FROM runs),
ex AS (SELECT source, min(exchange) AS exchange FROM pipelines GROUP BY source),
folded AS (SELECT DISTINCT lower(trim(source, E' \t\n\r')) AS f FROM pipelines),
res AS (SELECT r.*, ex.exchange,
               CASE WHEN ex.exchange = 'form_tsv' THEN NULL ELSE coalesce(r.cycle, 1) END::INTEGER AS rcycle
        FROM r LEFT JOIN ex USING (source)),
tagged AS (
  SELECT run_id, source,
    CASE WHEN exchange IS NULL AND lower(trim(source, E' \t\n\r')) IN (SELECT f FROM folded) THEN 'dirty_source'
         WHEN exchange IS NULL THEN 'unknown_source'
         WHEN rcycle IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cycle_codes c WHERE c.source = res.source AND c.cycle = res.rcycle) THEN 'unknown_cycle'
         WHEN post_date > as_of THEN 'future_day'
         WHEN backfill_days IS NOT NULL AND post_date IS NOT NULL THEN 'backfill_with_day'
    END AS reason
  FROM res)
SELECT * FROM tagged WHERE reason IS NOT NULL
