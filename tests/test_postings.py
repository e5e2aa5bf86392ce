"""Posting links of every task equal those that plain Python finds on its index page."""

import re
from collections import Counter

from bruteforce import load
from conftest import sf_dir

from capgrid.functions.kernels import decode_body, parse_markup
from capgrid.plans import queries


def matching_links(tasks, tables):
    """(run_id, target, post_date, cycle, pos, href, text) of each link that names a task's gas day, then its cycle."""
    pages = {}
    for r in tables["responses"]:
        key, order = (r["run_id"], r["target"]), (r["attempt"], r["archived_at"], r["response_id"])
        if r["kind"] == "page" and r["step"] == 0 and r["post_date"] is None and (key not in pages or order > pages[key][0]):
            pages[key] = (order, r)
    indexed = {p["source"] for p in tables["pipelines"] if p["exchange"] == "indexed_csv"}
    names = {(c["source"], c["cycle"]): c["cycle_name"] for c in tables["cycle_codes"]}
    anchors = {}
    for key, (_, r) in pages.items():
        good = r["error"] is None and r["status"] is not None and r["status"] < 400 and r["body"]
        anchors[key] = parse_markup(decode_body(r["body"], r["encoding"])[0], ())[0] if good else []
    for t in tasks:
        if t.source in indexed and (t.source, t.cycle) in names:
            for pos, (href, text) in enumerate(anchors.get((t.run_id, t.target), [])):
                _, day, rest = text.split("\n", 1)[0].partition(t.post_date.strftime("%m/%d/%Y"))
                if day and names[t.source, t.cycle] in rest:
                    yield t.run_id, t.target, t.post_date, t.cycle, pos, href, text


def test_links_first_links_and_numbers(spark):
    root = sf_dir("sf0.001")
    want = list(matching_links(queries.build_requests(spark, root).collect(), load(root)))
    assert want and Counter(map(tuple, queries.match_postings(spark, root).collect())) == Counter(want)
    first = {}
    for run, target, day, cycle, pos, href, _ in sorted(want, key=lambda x: x[4]):
        first.setdefault((run, target, day), (cycle, pos, href))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in queries.first_posting(spark, root).collect()} == first
    numbers = {key: re.search("[0-9]+", href or "") for key, (*_, href) in first.items()}
    found = {tuple(r)[:3]: r.seq for r in queries.extract_sequence_number(spark, root).collect()}
    assert found == {key: number and number[0] for key, number in numbers.items()}
