-- The task table: runs resolved, expanded over targets and gas days.
WITH r AS (SELECT DISTINCT * FROM runs),
ex AS (SELECT source, min(exchange) AS exchange FROM pipelines GROUP BY source),
res AS (SELECT r.run_id, r.job_id, r.source, ex.exchange, r.backfill_days, r.as_of,
               CASE WHEN r.backfill_days IS NULL THEN coalesce(r.post_date, r.as_of) END AS post_date,
               CASE WHEN ex.exchange = 'form_tsv' THEN NULL ELSE coalesce(r.cycle, 1) END::INTEGER AS cycle
        FROM r JOIN ex USING (source)),
days AS (SELECT run_id, post_date AS day FROM res WHERE backfill_days IS NULL
         UNION ALL
         SELECT res.run_id, (res.as_of - res.backfill_days + CAST(g.i AS INTEGER))::DATE
         FROM res, LATERAL (SELECT range AS i FROM range(0, res.backfill_days + 1)) g
         WHERE res.backfill_days IS NOT NULL AND res.backfill_days >= 0),
cc AS (SELECT DISTINCT source, cycle, cycle_name FROM cycle_codes)
SELECT res.run_id, res.job_id, res.source, p.exchange, p.target, p.target_ord, days.day AS post_date,
       res.cycle, cc.cycle_name,
       CASE WHEN p.exchange = 'form_xlsx' THEN strftime(days.day, '%Y-') || CAST(month(days.day) AS VARCHAR) || strftime(days.day, '-%d')
            ELSE strftime(days.day, '%m/%d/%Y') END AS request_date
FROM res JOIN days USING (run_id) JOIN pipelines p ON p.source = res.source
LEFT JOIN cc ON cc.source = res.source AND cc.cycle = res.cycle
