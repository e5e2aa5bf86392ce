-- One row per run and catalog target of its source.
SELECT DISTINCT r.run_id, p.source, p.target, p.target_ord
FROM runs r JOIN pipelines p ON p.source = r.source
