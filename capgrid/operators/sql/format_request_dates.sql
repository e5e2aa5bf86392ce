-- Each task's gas day in its site's format and in ISO form.
WITH r AS (SELECT DISTINCT * FROM runs),
res AS (SELECT r.run_id, r.source, r.backfill_days, r.as_of,
               CASE WHEN r.backfill_days IS NULL THEN coalesce(r.post_date, r.as_of) END AS post_date
        FROM r WHERE r.source IN (SELECT source FROM pipelines)),
days AS (SELECT run_id, source, post_date AS day FROM res WHERE backfill_days IS NULL
         UNION ALL
         SELECT res.run_id, res.source, (res.as_of - res.backfill_days + CAST(g.i AS INTEGER))::DATE
         FROM res, LATERAL (SELECT range AS i FROM range(0, res.backfill_days + 1)) g
         WHERE res.backfill_days IS NOT NULL AND res.backfill_days >= 0)
SELECT days.run_id, p.target, days.day AS post_date,
       CASE WHEN p.exchange = 'form_xlsx' THEN strftime(days.day, '%Y-') || CAST(month(days.day) AS VARCHAR) || strftime(days.day, '-%d')
            ELSE strftime(days.day, '%m/%d/%Y') END AS request_date,
       strftime(days.day, '%Y-%m-%d') AS iso_date
FROM days JOIN pipelines p ON p.source = days.source
