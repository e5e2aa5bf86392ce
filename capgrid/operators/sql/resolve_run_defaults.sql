-- Unique runs with the gas day and cycle defaults filled in.
WITH r AS (SELECT DISTINCT * FROM runs),
ex AS (SELECT source, min(exchange) AS exchange FROM pipelines GROUP BY source)
SELECT r.run_id, r.job_id, r.source,
       CASE WHEN r.backfill_days IS NULL THEN coalesce(r.post_date, r.as_of) ELSE r.post_date END AS post_date,
       CASE WHEN ex.exchange = 'form_tsv' THEN NULL ELSE coalesce(r.cycle, 1) END::INTEGER AS cycle,
       r.backfill_days, r.as_of
FROM r LEFT JOIN ex USING (source)
