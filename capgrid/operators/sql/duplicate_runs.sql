-- Runs submitted more than once, and distinct runs asking for the same collection.
WITH copies AS (SELECT run_id, count(*) AS copies FROM runs GROUP BY run_id),
u AS (SELECT DISTINCT run_id, source, post_date, cycle, backfill_days, as_of FROM runs),
same AS (SELECT a.run_id, count(b.run_id) AS same_request
         FROM u a LEFT JOIN u b
           ON b.run_id <> a.run_id AND a.source IS NOT DISTINCT FROM b.source
          AND a.post_date IS NOT DISTINCT FROM b.post_date AND a.cycle IS NOT DISTINCT FROM b.cycle
          AND a.backfill_days IS NOT DISTINCT FROM b.backfill_days AND a.as_of IS NOT DISTINCT FROM b.as_of
         GROUP BY a.run_id)
SELECT run_id, copies, same_request FROM copies JOIN same USING (run_id)
WHERE copies > 1 OR same_request > 0
