"""Collections leave their failures, snapshots, counts and typed reports behind, equal to their cells."""

import csv
import io
from collections import Counter
from pathlib import Path

from conftest import sf_dir

from capgrid.plans import queries
from capgrid.plans.snapshots import current_cells


def _files(path):
    return {str(f): f.read_bytes() for f in Path(path).rglob("*") if f.is_file()}


def _filled(cells):
    return Counter((r.source, r.target, r.post_date, r.cycle, r.row_idx, r.column_name, r.value) for r in cells if r.value is not None)


def test_backfill_keeps_cells_and_failures(spark, tmp_path):
    rounds = queries.backfill_until_complete(spark, sf_dir("sf0.001"), str(tmp_path)).collect()
    key = lambda r: (r.run_id, r.target, r.post_date)
    failed = {key(r) for r in spark.read.parquet(f"{tmp_path}/failures").collect()}
    assert failed == {key(r) for r in rounds if r.round is None}
    cells = spark.read.parquet(f"{tmp_path}/cells").select("run_id", "target", "post_date").distinct()
    assert {key(r) for r in cells.collect()} <= {key(r) for r in rounds if r.round is not None}


def test_rejected_and_accepted_together_are_everything(spark, tmp_path):
    root = sf_dir("sf0.001")
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}").collect()
    rejected = {r.run_id for r in queries.invalid_runs(spark, root, f"{tmp_path}/runs").collect()}
    accepted = {r.run_id for r in read("runs/accepted")}
    assert rejected and accepted and not rejected & accepted
    assert rejected | accepted == {r.run_id for r in spark.read.parquet(f"{root}/runs.parquet").collect()}

    bad = {r.response_id for r in queries.quarantine_bad_documents(spark, root, f"{tmp_path}/reports").collect()}
    clean = {r.response_id for r in read("reports/clean")}
    archive = spark.read.parquet(f"{root}/responses.parquet").where("kind = 'report'").select("response_id")
    assert bad and clean and not bad & clean and bad | clean == {r.response_id for r in archive.collect()}

    key = lambda r: (r.run_id, r.target, r.post_date)
    failed = {key(r) for r in queries.split_failures(spark, root, f"{tmp_path}/fetches").collect()}
    good = {key(r) for r in read("fetches/good_tasks")}
    assert good and not failed & good
    assert failed | good == {key(r) for r in queries.build_requests(spark, root).collect()}


def test_scans_report_unusable_documents(spark, tmp_path):
    root = sf_dir("sf0.001")
    counted = Counter()
    for r in queries.parse_failures_by_format(spark, root).collect():
        counted[r.exchange, r.reason] += r.documents
    found = Counter()
    for scan in (queries.scan_csv_reports, queries.scan_tsv_reports):
        out = str(tmp_path / scan.__name__)
        cells = {r.response_id for r in scan(spark, root, out).select("response_id").distinct().collect()}
        failures = spark.read.parquet(f"{out}/failures").collect()
        assert cells and not cells & {r.response_id for r in failures}
        found.update((r.exchange, r.reason) for r in failures)
    queries.scan_xlsx_grid(spark, root, str(tmp_path / "grid"))
    found.update(("form_xlsx", r.reason) for r in spark.read.parquet(f"{tmp_path}/grid/failures").collect())
    assert found == counted
