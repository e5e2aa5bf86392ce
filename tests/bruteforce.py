"""A plain-Python, one-machine reading of the collection rules, used as a test oracle.

It reads the tables with DuckDB and walks every run, task and step in loops, so it
shares no plan with the Spark job; only the byte-level helpers (charset decoding,
the workbook reader and the HTML walker) are reused.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import duckdb

from capgrid.functions.kernels import decode_body, parse_markup, read_first_sheet, WorkbookError

TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
FORM_IDS = ("__VIEWSTATE", "__EVENTARGUMENT", "__EVENTTARGET", "__VIEWSTATEGENERATOR", "__EVENTVALIDATION")
REPORT_STEP = {"session_csv": 2, "indexed_csv": 1, "form_tsv": 0, "form_xlsx": 1}


def _rows(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def load(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    t = {}
    for name in ("runs", "pipelines", "cycle_codes", "responses"):
        t[name] = _rows(con, f"SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return t


def name_rules(raw):
    named = [x if x not in (None, "") else f"Unnamed: {i}" for i, x in enumerate(raw)]
    return [f"{x}.{named[:i].count(x)}" if named[:i].count(x) else x for i, x in enumerate(named)]


def parse_delimited(text, sep):
    # A record is blank when its source lines hold only spaces (and tabs, unless the
    # tab separates fields); a quoted empty field ("") is a record, not a blank line.
    lines = io.StringIO(text, newline="").readlines()
    reader = csv.reader(iter(lines), delimiter=sep)
    blank = " \t\r\n" if sep == "," else " \r\n"
    recs, seen = [], 0
    for r in reader:
        raw = "".join(lines[seen:reader.line_num])
        seen = reader.line_num
        if r and raw.strip(blank) != "":
            recs.append(r)
    if not recs:
        return None
    header, data = recs[0], recs[1:]
    if any(len(r) > len(header) for r in data):
        return None
    return name_rules(header), [r + [None] * (len(header) - len(r)) for r in data]


def parse_workbook(body):
    try:
        _, cells = read_first_sheet(body)
    except WorkbookError:
        return None
    if not cells:
        return None
    n = max(r for r, _, _ in cells) + 1
    w = max(c for _, c, _ in cells) + 1
    grid = [[None] * w for _ in range(n)]
    for r, c, v in cells:
        grid[r][c] = v
    if n < 9:
        return None
    info_names, info_values = [], {}
    for i, name in enumerate(grid[0]):
        if name is None:
            continue
        if name not in info_names:
            info_names.append(name)
        info_values[name] = grid[1][i]
    header = name_rules(info_names + grid[3])
    rows = [[info_values[n] for n in info_names] + grid[i] for i in range(4, n - 4)]
    return header, rows


def collect(root, documents=None):
    """(cells, failures), and every usable document's place and column names added to the list ``documents``: cells as tuples (run_id, source, target, target_ord, post_date,
    cycle, row_idx, col_pos, column_name, value); failures as (run_id, target, post_date, stage, reason)."""
    t = load(root)
    pipes = t["pipelines"]
    exchange = {p["source"]: p["exchange"] for p in pipes}
    codes = {(c["source"], c["cycle"]): c["cycle_name"] for c in t["cycle_codes"]}
    runs = {r["run_id"]: r for r in t["runs"]}
    responses = {r["response_id"]: r for r in t["responses"]}
    best = {}
    for r in responses.values():
        k = (r["run_id"], r["target"], r["post_date"], r["cycle"], r["kind"], r["step"])
        order = (r["attempt"], r["archived_at"], r["response_id"])
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    winner = {k: v[1] for k, v in best.items()}

    def reason(r):
        if r is None:
            return "missing"
        if r["error"] is not None or r["status"] is None:
            return "error"
        if r["status"] >= 400:
            return "status"
        if r["body"] is None or len(r["body"]) == 0:
            return "empty"
        return None

    cells, failures = [], []
    for run in runs.values():
        src = run["source"]
        if src not in exchange:
            failures.append((run["run_id"], None, None, "run", "run"))
            continue
        ex = exchange[src]
        cycle = None if ex == "form_tsv" else (run["cycle"] if run["cycle"] is not None else 1)
        if run["backfill_days"] is None:
            days = [run["post_date"] or run["as_of"]]
        else:
            days = [run["as_of"] - dt.timedelta(days=run["backfill_days"] - i) for i in range(run["backfill_days"] + 1)]
        for p in [p for p in pipes if p["source"] == src]:
            for day in days:
                key = (run["run_id"], p["target"], day)

                def fail(stage, why):
                    failures.append((*key, stage, why))

                name = codes.get((src, cycle))
                if ex == "indexed_csv" and name is None:
                    fail("cycle", "cycle")
                    continue
                page = None
                if ex in ("indexed_csv", "form_xlsx"):
                    pk = (run["run_id"], p["target"], None, None, "page", 0) if ex == "indexed_csv" else (
                        run["run_id"], p["target"], day, cycle, "page", 0)
                    page = winner.get(pk)
                    if reason(page):
                        fail("page", reason(page))
                        continue
                    text, _ = decode_body(page["body"], page["encoding"])
                    anchors, inputs = parse_markup(text, FORM_IDS)
                    if ex == "indexed_csv":
                        pattern = re.compile(".*?" + re.escape(day.strftime("%m/%d/%Y")) + ".*?" + re.escape(name))
                        first = next((a for a in anchors if pattern.match(a[1].split("\n", 1)[0])), None)
                        digits = re.search(r"[0-9]+", first[0]) if first and first[0] is not None else None
                        if digits is None:
                            fail("posting", "posting")
                            continue
                    else:
                        if any(i not in {x for x, _ in inputs} for i in FORM_IDS):
                            fail("form_state", "form_state")
                            continue
                rep = winner.get((run["run_id"], p["target"], day, cycle, "report", REPORT_STEP[ex]))
                if reason(rep):
                    fail("report", reason(rep))
                    continue
                if ex == "form_xlsx":
                    parsed = parse_workbook(rep["body"])
                else:
                    parsed = parse_delimited(decode_body(rep["body"], rep["encoding"])[0], "\t" if ex == "form_tsv" else ",")
                if parsed is None:
                    fail("parse", "parse")
                    continue
                header, rows = parsed
                if documents is not None:
                    names = [n for n in header if ex != "indexed_csv" or not n.startswith("Unnamed")]
                    place = (p["target_ord"], day, -1 if cycle is None else cycle, run["run_id"])
                    documents.append((src, place, (*key, cycle), names, len(rows)))
                for ri, row in enumerate(rows):
                    for ci, (n, v) in enumerate(zip(header, row)):
                        if ex == "indexed_csv" and n.startswith("Unnamed"):
                            continue
                        cells.append((run["run_id"], src, p["target"], p["target_ord"], day, cycle, ri, ci, n, None if v in TOKENS else v))
    return cells, failures
