"""The archive gives back every page's payload, and plain WARC files hold the same records."""

import base64
import hashlib
import re
from pathlib import Path

from capgrid.llm import warc

PAGES = [
    (1, "http://a.example/\u2028WARC-Type: none", "<p>same é</p>"),
    (2, "http://b.example/x\r\ny", "<p>same é</p>"),
    (3, None, None),
    (4, "http://c.example/", ""),
    (5, "http://d.example/", "\r\nWARC-Type: response\r\n\r\n\r\n"),
    (None, "http://e.example/", "<p>same é</p>"),
    (7, "http://f.example/", "z" * 300_000),
    (7, "http://f.example/", "z" * 300_000),
]
SCHEMA = "page_id bigint, url string, html string"


def expected(revisit_from=0):
    rows = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        same = [p for p, _, h in PAGES if (h or "") == (html or "") and p is not None]
        revisit = page != max(same) and len(data) >= revisit_from
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        rows.append((page, len(data), digest, "revisit" if revisit else "response", max(same) if revisit else None))
    return sorted(rows, key=str)


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    for least in (0, 5):
        warc.write_archive(pages, f"{tmp_path}/{least}", revisit_from_bytes=least)
        back = warc.read_archive(spark, f"{tmp_path}/{least}")
        columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        assert sorted(map(tuple, back.select(columns).collect()), key=str) == expected(least)
        assert sorted(r.url for r in back.collect() if r.url)[:3] == [
            "http://a.example/\u2028WARC-Type: none",
            "http://b.example/x%0D%0Ay",
            "http://c.example/",
        ]
        html = sorted(((r.page_id, r.payload.decode()) for r in back.collect()), key=str)
        assert html == sorted(((p, h or "") for p, _, h in PAGES), key=str)
    assert spark.read.parquet(f"{tmp_path}/0/payloads").count() == 4


def test_exported_files_are_well_formed(spark, tmp_path):
    warc.write_archive(spark.createDataFrame(PAGES, SCHEMA), f"{tmp_path}/a")
    warc.export_warc(warc.read_archive(spark, f"{tmp_path}/a"), f"{tmp_path}/warc")
    types = []
    for file in Path(tmp_path, "warc").glob("part-*"):
        data = file.read_bytes()
        while data:
            header, _, rest = data.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            types.append(re.search(rb"WARC-Type: (\w+)", header)[1])
            assert rest[length : length + 4] == b"\r\n\r\n"
            data = rest[length + 4 :]
    assert sorted(types) == [b"response"] * 5 + [b"revisit"] * 3


def test_an_empty_table_makes_an_empty_archive(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert warc.read_archive(spark, f"{tmp_path}/none").count() == 0
