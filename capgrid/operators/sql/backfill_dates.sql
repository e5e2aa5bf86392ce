-- Gas days of each backfill run, earliest first.
WITH r AS (SELECT DISTINCT run_id, backfill_days, as_of FROM runs WHERE backfill_days IS NOT NULL AND backfill_days >= 0)
SELECT r.run_id, (r.as_of - r.backfill_days + CAST(g.i AS INTEGER))::DATE AS post_date, g.i::INTEGER AS day_pos
FROM r, LATERAL (SELECT range AS i FROM range(0, r.backfill_days + 1)) g
