"""Report parsing on small documents built here, including odd ones.

The report texts, pages and workbooks below are made up for the tests.
"""

import io
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bruteforce import parse_delimited as python_csv
from bruteforce import parse_workbook as python_workbook
from capgrid.functions import kernels
from capgrid.operators.reports import parse_documents

DELIMITED = {
    "plain": ("session_csv", "Loc,Name,Cap\n1,A,100\n2,B,200\n"),
    "quoted separators and newlines": ("session_csv", 'Loc,Note\n1,"a, b"\n2,"line1\nline2"\n3,"say ""hi"""\n'),
    "stray quote inside a field": ("indexed_csv", 'Loc,Desc\n1,12" main\n2,plain\n'),
    "blank and repeated header names": ("session_csv", "A,,A,B,A\n1,2,3,4,5\n"),
    "short rows padded": ("session_csv", "A,B,C\n1\n1,2\n"),
    "blank lines skipped": ("session_csv", "\n\nA,B\n\n1,2\n   \n3,4\n"),
    "header only": ("session_csv", "A,B,C\n"),
    "crlf line ends": ("session_csv", "A,B\r\n1,2\r\n3,4\r\n"),
    "ragged row fails": ("session_csv", "A,B\n1,2,3\n"),
    "tabs with commas as data": ("form_tsv", "Loc\tName\n1\tA, B\n2\tC\n"),
    "tsv blank header cell": ("form_tsv", "Loc\t\tCap\n1\tx\t5\n"),
    "whitespace kept": ("session_csv", " A , B\n 1 , 2 \n"),
}


def _parse(spark, docs):
    rows = [(name, exchange, text.encode("utf-8"), "utf-8") for name, (exchange, text) in docs.items()]
    df = spark.createDataFrame(rows, "name string, exchange string, body binary, encoding string")
    return {r["name"]: r for r in parse_documents(df).collect()}


def test_delimited_documents_match_python_csv(spark):
    got = _parse(spark, DELIMITED)
    for name, (exchange, text) in DELIMITED.items():
        want = python_csv(text, "\t" if exchange == "form_tsv" else ",")
        row = got[name]
        if want is None:
            assert row["parse_error"] is not None, name
            continue
        assert row["parse_error"] is None, (name, row["parse_error"])
        header, rows = want
        assert list(row["header"]) == header, name
        padded = [list(r) + [None] * (len(header) - len(r)) for r in row["rows"]]
        assert padded == rows, name


field = st.text(alphabet=st.sampled_from(list('ab ,"\n\t1')), max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(field, min_size=1, max_size=4), min_size=1, max_size=5))
def test_written_csv_reads_back(spark, records):
    out = io.StringIO()
    import csv

    csv.writer(out, lineterminator="\n").writerows(records)
    text = out.getvalue()
    got = _parse(spark, {"doc": ("session_csv", text)})["doc"]
    want = python_csv(text, ",")
    if want is None:
        assert got["parse_error"] is not None
        return
    assert got["parse_error"] is None
    assert list(got["header"]) == want[0]
    assert [list(r) + [None] * (len(want[0]) - len(r)) for r in got["rows"]] == want[1]


def test_decoding_by_declared_charset():
    text, replaced = kernels.decode_body("Café".encode("windows-1252"), "windows-1252")
    assert text == "Café" and replaced == 0
    text, replaced = kernels.decode_body(b"\xef\xbb\xbfA,B\n\xff", "utf-8")
    assert text == "A,B\n�" and replaced == 1
    assert kernels.decode_body(None, "utf-8") == (None, None)
    assert kernels.decode_body(b"x", "no-such-charset")[0] == "x"


def test_markup_links_and_inputs():
    page = (
        '<html><body><a href="/r/123?x=1">08/05/2022 Timely\nmore</a>'
        '<a>no href</a><a href="/r/9">08/05/2022 &amp; Evening</a>'
        '<input id="__VIEWSTATE" value="abc"><input id="__EVENTTARGET"><br></body></html>'
    )
    anchors, inputs = kernels.parse_markup(page, ("__VIEWSTATE", "__EVENTTARGET"))
    assert anchors == [("/r/123?x=1", "08/05/2022 Timely\nmore"), (None, "no href"), ("/r/9", "08/05/2022 & Evening")]
    assert inputs == [("__VIEWSTATE", "abc"), ("__EVENTTARGET", None)]


def _sheet_xml(grid):
    rows = []
    for r, cells in enumerate(grid):
        cs = []
        for c, v in enumerate(cells):
            if v is None:
                continue
            ref = f"{chr(65 + c)}{r + 1}"
            if isinstance(v, str):
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
        rows.append(f'<row r="{r + 1}">{"".join(cs)}</row>')
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    return f'<worksheet xmlns="{ns}"><sheetData>{"".join(rows)}</sheetData></worksheet>'


def make_workbook(grid):
    """A minimal one-sheet XLSX package holding ``grid``."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(
            "_rels/.rels",
            f'<Relationships xmlns="{pkg}"><Relationship Id="rId1" Type="{rel}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        )
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{pkg}"><Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/sheet1.xml", _sheet_xml(grid))
    return buf.getvalue()


WORKBOOK = [
    ["Pipeline", None, "Cycle", "Pipeline"],
    ["P1", None, "Timely", "P2"],
    ["ignored"],
    ["Loc", "Cap", None, "Loc"],
    [1, 100, "x", "a"],
    [None, None, None, None],
    [2, 250.5, None, "b"],
    ["footer 1"],
    ["footer 2"],
    ["footer 3"],
    ["footer 4"],
]


def test_workbook_flattened_like_python(spark):
    body = make_workbook(WORKBOOK)
    short = make_workbook(WORKBOOK[:6])
    rows = [("good", "form_xlsx", body, None), ("short", "form_xlsx", short, None), ("junk", "form_xlsx", b"not a zip", None)]
    df = spark.createDataFrame(rows, "name string, exchange string, body binary, encoding string")
    got = {r["name"]: r for r in parse_documents(df).collect()}
    header, data = python_workbook(body)
    assert list(got["good"]["header"]) == header == ["Pipeline", "Cycle", "Loc", "Cap", "Unnamed: 4", "Loc.1"]
    # a row ends at its last value; its missing cells are null
    assert [list(r) + [None] * (len(header) - len(r)) for r in got["good"]["rows"]] == data
    assert data[0] == ["P2", "Timely", "1", "100", "x", "a"]
    assert got["short"]["parse_error"] == "short_sheet"
    assert got["junk"]["parse_error"] == "bad_workbook"


@pytest.mark.parametrize("body", [b"", b"PK\x03\x04 broken"])
def test_unreadable_workbooks_raise_workbook_error(body):
    with pytest.raises(kernels.WorkbookError):
        kernels.read_first_sheet(body)
