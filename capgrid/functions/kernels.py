"""Per-document Python helpers that Spark calls through Arrow-batched pandas UDFs.

Each helper reads one document (a response body) and returns plain Python values.
Nothing here imports Spark, so the helpers can be unit-tested directly. The Spark
wrappers live in ``capgrid.functions.udfs``; Spark partitions, shuffles and
joins the documents, these helpers only decode bytes and walk markup.
"""

from __future__ import annotations

import codecs
import io
import re
import zipfile
from html.parser import HTMLParser
from xml.etree import ElementTree

UTF8_BOM = b"\xef\xbb\xbf"
REPLACEMENT = "�"


# --------------------------------------------------------------------------- text


def _codec(encoding):
    """Python codec name for a declared charset; UTF-8 when absent, unknown or no text encoding."""
    if encoding is None or not str(encoding).strip():
        return "utf-8"
    try:
        name = codecs.lookup(str(encoding).strip()).name
        b"a".decode(name, "ignore")  # codecs such as hex are known, but give no text
        return name
    except (LookupError, ValueError):
        return "utf-8"


def decode_body(body, encoding):
    """Decode bytes by their declared charset, never failing.

    A leading UTF-8 byte-order mark is dropped, and each invalid byte sequence
    becomes one U+FFFD. Returns ``(text, replaced)`` where ``replaced`` counts the
    U+FFFD characters the decoder added (not those already in the document).
    """
    if body is None:
        return None, None
    data = bytes(body)
    if data.startswith(UTF8_BOM):
        data = data[len(UTF8_BOM):]
    codec = _codec(encoding)
    text = data.decode(codec, errors="replace")
    if REPLACEMENT in text:
        kept = data.decode(codec, errors="ignore").count(REPLACEMENT)
        replaced = text.count(REPLACEMENT) - kept
    else:
        replaced = 0
    return text, replaced


def is_valid(body, encoding):
    """True when the bytes decode in the charset with no invalid sequence."""
    if body is None:
        return None
    try:
        bytes(body).decode(_codec(encoding), errors="strict")
        return True
    except UnicodeDecodeError:
        return False


# --------------------------------------------------------------------------- markup


class _LinkAndInputCollector(HTMLParser):
    """Collects ``<a>`` elements (href, descendant text) and ``<input>`` attributes."""

    def __init__(self, input_ids):
        super().__init__(convert_charrefs=True)
        self.anchors = []
        self.inputs = []
        self._open = None
        self._input_ids = input_ids

    @staticmethod
    def _attr(attrs, name):
        for key, value in attrs:
            if key == name:
                return True, ("" if value is None else value)
        return False, None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            _, href = self._attr(attrs, "href")
            self.anchors.append([href, []])
            # Links cannot nest: a new <a> ends the one still open.
            self._open = len(self.anchors) - 1
        elif tag == "input":
            has_id, ident = self._attr(attrs, "id")
            if has_id and (self._input_ids is None or ident in self._input_ids):
                _, value = self._attr(attrs, "value")
                self.inputs.append((ident, value))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == "a":
            self._open = None

    def handle_endtag(self, tag):
        if tag == "a":
            self._open = None

    def handle_data(self, data):
        if self._open is not None:
            self.anchors[self._open][1].append(data)


def parse_markup(text, input_ids=None):
    """Return ``(anchors, inputs)`` of an HTML page.

    ``anchors`` is a list of ``(href, text)`` in document order: href is None when
    the attribute is absent, text is all descendant text with references decoded.
    ``inputs`` lists ``(id, value)`` of ``<input>`` elements whose id is in
    ``input_ids`` (all ids when None); value is None when the attribute is absent.
    """
    if text is None:
        return [], []
    parser = _LinkAndInputCollector(None if input_ids is None else set(input_ids))
    parser.feed(text)
    parser.close()
    anchors = [(href, "".join(parts)) for href, parts in parser.anchors]
    return anchors, parser.inputs


# --------------------------------------------------------------------------- workbooks

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_CELL_REF = re.compile(r"^\$?([A-Za-z]{1,3})\$?(\d+)$")
_INT_TEXT = re.compile(r"^[+-]?\d+$")


class WorkbookError(ValueError):
    """The body is not a readable workbook."""


def _q(tag):
    return f"{{{_MAIN_NS}}}{tag}"


_ROW, _C, _V, _IS, _T, _R = map(_q, ("row", "c", "v", "is", "t", "r"))

WHOLE_SHEET = 1 << 20
"""Sheets of up to this many bytes are parsed in one go; larger ones cell by cell, so that memory stays small."""


def _rows_and_cells(sheet):
    """The elements of a sheet in document order; each row comes before its cells, each cell is complete."""
    if len(sheet) <= WHOLE_SHEET:
        yield from ElementTree.fromstring(sheet).iter()
        return
    for event, elem in ElementTree.iterparse(io.BytesIO(sheet), events=("start", "end")):
        if (event == "end") == (elem.tag == _C):
            yield elem
            if event == "end":
                elem.clear()


def _resolve(base_dir, target):
    if target.startswith("/"):
        return target.lstrip("/")
    parts = [p for p in (base_dir + "/" + target).split("/") if p]
    out = []
    for part in parts:
        if part == "..":
            if out:
                out.pop()
        elif part != ".":
            out.append(part)
    return "/".join(out)


def _relationships(zf, rels_path, base_dir):
    try:
        root = ElementTree.fromstring(zf.read(rels_path))
    except KeyError:
        return {}
    rels = {}
    for rel in root.iter(f"{{{_PKG_REL_NS}}}Relationship"):
        rels[rel.get("Id")] = (rel.get("Type", ""), _resolve(base_dir, rel.get("Target", "")))
    return rels


def _text_of(element):
    """Concatenated text of the ``<t>`` runs of a string item, phonetic runs left out."""
    pieces = []
    for child in element:
        if child.tag == _T:
            pieces.append(child.text or "")
        elif child.tag == _R:
            for t in child.iter(_T):
                pieces.append(t.text or "")
    return "".join(pieces)


def _number_text(raw):
    raw = raw.strip()
    if _INT_TEXT.match(raw):
        return str(int(raw))
    value = float(raw)
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


def _column_index(letters):
    index = 0
    for ch in letters.upper():
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def read_first_sheet(body):
    """The sheets and cells of :func:`_read_package`; any error in reading is a ``WorkbookError``.

    Damaged archives fail in many ways: bad checksums, broken compression, encrypted or missing parts.
    """
    try:
        return _read_package(body)
    except WorkbookError:
        raise
    except Exception as exc:
        raise WorkbookError(f"unreadable workbook: {exc}") from None


def _read_package(body):
    """Read the first sheet (in workbook order) of an XLSX body.

    Returns ``(sheet_count, cells)`` where ``cells`` is a list of
    ``(row_idx, col_idx, text)`` for every cell holding a value, 0-based positions
    from the cell references. Raises ``WorkbookError`` when the body is not a
    workbook.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(bytes(body)))
    except (zipfile.BadZipFile, ValueError, OSError) as exc:
        raise WorkbookError(f"not a zip archive: {exc}") from None
    with zf:
        package = _relationships(zf, "_rels/.rels", "")
        workbook_path = next(
            (path for kind, path in package.values() if kind.endswith("/officeDocument")),
            "xl/workbook.xml",
        )
        base_dir = workbook_path.rsplit("/", 1)[0] if "/" in workbook_path else ""
        try:
            workbook = ElementTree.fromstring(zf.read(workbook_path))
        except (KeyError, ElementTree.ParseError) as exc:
            raise WorkbookError(f"no workbook part: {exc}") from None
        sheets = list(workbook.iter(_q("sheet")))
        if not sheets:
            raise WorkbookError("workbook lists no sheet")
        rels_dir = f"{base_dir}/_rels" if base_dir else "_rels"
        rels = _relationships(zf, f"{rels_dir}/{workbook_path.rsplit('/', 1)[-1]}.rels", base_dir)
        rel_id = sheets[0].get(f"{{{_REL_NS}}}id")
        if rel_id not in rels:
            raise WorkbookError("first sheet has no relationship")
        sheet_path = rels[rel_id][1]
        shared_path = next(
            (path for kind, path in rels.values() if kind.endswith("/sharedStrings")), None
        )
        shared = []
        if shared_path is not None:
            try:
                sst = ElementTree.fromstring(zf.read(shared_path))
                shared = [_text_of(si) for si in sst.iter(_q("si"))]
            except KeyError:
                shared = []
        try:
            sheet_bytes = zf.read(sheet_path)
        except KeyError:
            raise WorkbookError("first sheet part is missing") from None

    cells = []
    row_idx = -1
    col_idx = -1
    try:
        for elem in _rows_and_cells(sheet_bytes):
            if elem.tag == _ROW:
                number = elem.get("r")
                row_idx = int(number) - 1 if number else row_idx + 1
                col_idx = -1
            elif elem.tag == _C:
                ref = elem.get("r")
                match = _CELL_REF.match(ref) if ref else None
                if match:
                    col_idx = _column_index(match.group(1))
                    row_idx = int(match.group(2)) - 1
                else:
                    col_idx += 1
                kind = elem.get("t", "n")
                v = elem.find(_V)
                raw = v.text if v is not None else None
                if kind == "s":
                    value = shared[int(raw)] if raw is not None and raw.strip() else None
                elif kind == "inlineStr":
                    is_elem = elem.find(_IS)
                    value = _text_of(is_elem) if is_elem is not None else None
                elif kind == "b":
                    value = None if raw is None else ("TRUE" if raw.strip() in ("1", "true") else "FALSE")
                elif kind in ("str", "e", "d"):
                    value = raw
                else:
                    value = None if raw is None or not raw.strip() else _number_text(raw)
                if value is not None and value != "":
                    cells.append((row_idx, col_idx, value))
    except (ElementTree.ParseError, ValueError, IndexError) as exc:
        raise WorkbookError(f"unreadable sheet: {exc}") from None
    return len(sheets), cells

