"""Spreadsheet workbooks (.xlsx) as a Spark source and sink.

A workbook is a zip of XML parts; only the cell values of the first sheet
matter here.  Writing streams one sheet per workbook with inline-string
cells, so a task never holds a whole workbook in memory; reading streams the
sheet XML with ``iterparse`` and yields Arrow batches.  Both run inside
``mapInArrow`` tasks: a workbook cannot be split, so parallelism is one
workbook per task at most, and many workbooks spread over many tasks.

Text survives a round trip exactly: XML special characters are escaped,
outer spaces are kept with ``xml:space="preserve"``, and characters XML
cannot carry (carriage return, other control characters) use the
spreadsheet ``_xHHHH_`` escape, with literal ``_xHHHH_`` text protected as
``_x005F_xHHHH_``.  NULL cells are left out; empty strings are written as
empty inline strings.
"""

from __future__ import annotations

import codecs
import io
import os
import re
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape, unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.lookup import broadcast_if_small
from ..schemas import TICKET_FIELDS
from ..session import local_path, qualified
from . import storage

# Rows a worksheet can hold, header included.
MAX_SHEET_ROWS = 1_048_576
# Records that fit one workbook.
MAX_RECORDS = MAX_SHEET_ROWS - 1
# Zip comment of workbooks written here: their sheet has one known layout
# (inline-string cells only), which the reader decodes on a fast path.
OWN_LAYOUT_MARK = b"furrow inline-string sheet 1"
BATCH_ROWS = 4096

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = ("http://schemas.openxmlformats.org/officeDocument/2006/"
           "relationships")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/'
    'content-types">'
    '<Default Extension="rels" ContentType="application/'
    'vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/'
    'vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/'
    'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
    'relationships"><Relationship Id="rId1" Type="http://schemas.'
    'openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_REL_NS}">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets>'
    '</workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
    'relationships"><Relationship Id="rId1" Type="http://schemas.'
    'openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>')

# Characters XML 1.0 cannot carry in text (tab and line feed can), plus CR,
# which XML parsers would turn into a line feed.
_UNSAFE_CHARS = "\x00-\x08\x0b-\x1f\ufffe\uffff"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
# One pass over the text: an unsafe character, or an underscore that would
# start an ``_xHHHH_`` sequence in the written text (the character after the
# four digits is an underscore or an unsafe character, whose escape starts
# with one), so that reading never mistakes plain text for an escape.
_TOKEN = re.compile(f"[{_UNSAFE_CHARS}]|_(?=x[0-9A-Fa-f]{{4}}(?:_|[{_UNSAFE_CHARS}]))")
# Anything that needs escaping; most cells contain none of it.
_SPECIAL = re.compile(f"[&<>{_UNSAFE_CHARS}]|_x")


def column_letter(index: int) -> str:
    """Spreadsheet column letters of a 0-based column index (0 -> A)."""
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def column_index(ref: str) -> int:
    """0-based column index of a cell reference or letters ('J5' -> 9)."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + ord(ch) - 64
        elif "a" <= ch <= "z":
            n = n * 26 + ord(ch) - 96
        else:
            break
    return n - 1




def encode_text(value: str) -> str:
    """Cell text as XML content, with the ``_xHHHH_`` escapes applied."""
    if not _SPECIAL.search(value):
        return value
    value = _TOKEN.sub(lambda m: "_x005F_" if m.group(0) == "_"
                       else f"_x{ord(m.group(0)):04X}_", value)
    return escape(value)


def decode_text(value: str) -> str:
    """Undo ``_xHHHH_`` escapes in cell text."""
    if "_x" not in value:
        return value
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), value)


def _cell(ref: str, value: str) -> str:
    return (f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">'
            f"{encode_text(value)}</t></is></c>")


class _SheetWriter:
    """Writes one workbook to a temporary file, then renames it in place,
    so a retried or speculative task never leaves a partial workbook."""

    def __init__(self, path: str, header: Sequence[str],
                 max_rows: int = MAX_SHEET_ROWS):
        self.path = path
        self.max_rows = max_rows
        self.tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        self.out = storage.open_output(self.tmp)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_DEFLATED)
        self.zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self.zip.writestr("_rels/.rels", _ROOT_RELS)
        self.zip.writestr("xl/workbook.xml", _WORKBOOK)
        self.zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self.sheet = self.zip.open("xl/worksheets/sheet1.xml", "w",
                                   force_zip64=True)
        self.sheet.write(
            ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
             f'<worksheet xmlns="{_MAIN_NS}"><sheetData>').encode())
        self.rows = 0
        self.letters = [column_letter(i) for i in range(len(header))]
        self._row(header)

    def _row(self, values: Sequence[str | None]) -> None:
        r = self.rows + 1
        if r > self.max_rows:
            raise ValueError(f"{self.path}: more rows than a sheet holds "
                             f"({self.max_rows})")
        cells = "".join(_cell(f"{self.letters[i]}{r}", v)
                        for i, v in enumerate(values) if v is not None)
        self.sheet.write(f'<row r="{r}">{cells}</row>'.encode())
        self.rows = r

    def add(self, values: Sequence[str | None]) -> None:
        self._row(values)

    @property
    def full(self) -> bool:
        return self.rows >= self.max_rows

    def close(self) -> int:
        self.sheet.write(b"</sheetData></worksheet>")
        self.sheet.close()
        self.zip.comment = OWN_LAYOUT_MARK
        self.zip.close()
        self.out.close()
        storage.move(self.tmp, self.path)
        return self.rows - 1


MANIFEST_SCHEMA = T.StructType([T.StructField("workbook", T.StringType()),
                                T.StructField("rows", T.LongType())])


def rollover_name(name: str, part: int) -> str:
    """``a/b.xlsx`` for part 1, ``a/b_2.xlsx`` for part 2, and so on."""
    if part == 1:
        return name
    stem, dot, ext = name.rpartition(".")
    return f"{stem}_{part}.{ext}" if dot else f"{name}_{part}"


def _writer_task(folder: str, columns: Sequence[str], rollover: bool,
                 max_rows: int):
    root = folder

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sheet, part, done = None, None, 1, []

        def open_sheet(name, n):
            return _SheetWriter(storage.join(root, rollover_name(name, n)),
                                columns, max_rows)

        for batch in batches:
            data = batch.to_pydict()
            names, has = data["workbook"], data["_has_row"]
            values = [data[c] for c in columns]
            for i, name in enumerate(names):
                if name != current:
                    if sheet is not None:
                        done.append((rollover_name(current, part),
                                     sheet.close()))
                    current, part = name, 1
                    sheet = open_sheet(name, part)
                if has[i]:
                    if rollover and sheet.full:
                        done.append((rollover_name(current, part),
                                     sheet.close()))
                        part += 1
                        sheet = open_sheet(current, part)
                    sheet.add([v[i] for v in values])
        if sheet is not None:
            done.append((rollover_name(current, part), sheet.close()))
        if done:
            yield pa.RecordBatch.from_pydict(
                {"workbook": [d[0] for d in done],
                 "rows": [d[1] for d in done]},
                schema=pa.schema([("workbook", pa.string()),
                                  ("rows", pa.int64())]))
    return write


def write_workbooks(rows: DataFrame, folder: str,
                    columns: Sequence[str] = TICKET_FIELDS,
                    names: DataFrame | None = None, rollover: bool = False,
                    max_rows: int = MAX_SHEET_ROWS) -> DataFrame:
    """Lazy plan that writes one workbook per distinct ``workbook`` value.

    ``rows`` holds ``workbook`` (a path relative to ``folder``) and
    ``columns``.  ``names`` may list workbooks to write even without rows
    (header only).  Existing workbooks of the same name are replaced.  A
    sheet holds ``max_rows`` rows including its header; a longer workbook
    fails, or with ``rollover`` continues in ``name_2.xlsx``, ``name_3.xlsx``
    and so on.  The returned manifest (workbook, rows) performs the writes
    when computed, so compute it once (for example by saving it).
    """
    data = rows.select("workbook", *[F.col(c).cast("string") for c in columns],
                       F.lit(True).alias("_has_row"))
    if names is not None:
        empty = names.select(
            "workbook", *[F.lit(None).cast("string").alias(c) for c in columns],
            F.lit(False).alias("_has_row"))
        data = data.unionByName(empty)
    folder = qualified(rows.sparkSession, folder)
    grouped = (data.repartition("workbook")
               .sortWithinPartitions("workbook", F.col("_has_row")))
    return grouped.mapInArrow(
        _writer_task(folder, list(columns), rollover, max_rows),
        MANIFEST_SCHEMA)


# ------------------------------------------------------------------ reading

def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        stream = zf.open("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    with stream:
        for _, el in ET.iterparse(stream, events=("end",)):
            if _local(el.tag) == "si":
                out.append(_item_text(el))
                el.clear()
    return out


def _item_text(el) -> str:
    """Text of a string item: plain ``t`` or rich-text runs (phonetic runs
    are skipped)."""
    parts = []
    for child in el:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for sub in child:
                if _local(sub.tag) == "t":
                    parts.append(sub.text or "")
    return "".join(parts)


def _first_sheet(zf: zipfile.ZipFile) -> str:
    try:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    except KeyError:
        return "xl/worksheets/sheet1.xml"
    rid = None
    for el in wb.iter():
        if _local(el.tag) == "sheet":
            rid = el.get(f"{{{_REL_NS}}}id")
            break
    for el in rels:
        if el.get("Id") == rid:
            target = el.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return "xl/" + target
    return "xl/worksheets/sheet1.xml"


_STRICT_NS = "http://purl.oclc.org/ooxml/spreadsheetml/main"


def _tags(name: str) -> frozenset:
    return frozenset({name, f"{{{_MAIN_NS}}}{name}", f"{{{_STRICT_NS}}}{name}"})


_ROW, _C, _V, _IS, _T, _R = (_tags(n) for n in ("row", "c", "v", "is", "t", "r"))


def _inline_text(is_el) -> str:
    parts = []
    for child in is_el:
        tag = child.tag
        if tag in _T:
            parts.append(child.text or "")
        elif tag in _R:
            for sub in child:
                if sub.tag in _T:
                    parts.append(sub.text or "")
    return "".join(parts)


def _row_values(el, shared: list[str]) -> dict[int, str | None]:
    row, nxt = {}, 0
    for c in el:
        if c.tag not in _C:
            continue
        ref = c.get("r")
        idx = column_index(ref) if ref else nxt
        kind = c.get("t")
        value = None
        if kind == "inlineStr":
            for child in c:
                if child.tag in _IS:
                    value = _inline_text(child)
        else:
            for child in c:
                if child.tag in _V:
                    value = child.text
            if value is not None and kind == "s":
                value = shared[int(value)]
        if value is not None and kind in ("inlineStr", "s", "str") \
                and "_x" in value:
            value = decode_text(value)
        row[idx] = value
        nxt = idx + 1
    return row


def _own_cells(letters: str) -> re.Pattern:
    return re.compile(rf'<c r="({letters})\d+" t="inlineStr"><is>'
                      r'<t xml:space="preserve">([^<]*)</t></is></c>')


_OWN_CELL = _own_cells("[A-Z]+")
CHUNK_BYTES = 1 << 22


def _own_rows(stream, only: Sequence[int] | None = None) \
        -> Iterator[dict[int, str | None]]:
    """Rows of a sheet written by :func:`write_workbooks`, read a few MB at
    a time and cut at row ends (cell text never holds a raw ``<``)."""
    cells = _OWN_CELL
    later = cells if only is None else _own_cells(
        "|".join(map(column_letter, only)))
    decoder = codecs.getincrementaldecoder("utf-8")()
    buf = ""
    while True:
        block = stream.read(CHUNK_BYTES)
        buf += decoder.decode(block, final=not block)
        cut = buf.rfind("</row>")
        if cut >= 0:
            part, buf = buf[:cut], buf[cut + 6:]
            for row in part.split("</row>"):
                values = {}
                for cell in cells.finditer(row):
                    text = cell.group(2)
                    if "&" in text:
                        text = unescape(text)
                    if "_x" in text:
                        text = decode_text(text)
                    values[column_index(cell.group(1))] = text
                yield values
                cells = later
        if not block:
            return


def iter_sheet_rows(data: bytes, only: Sequence[int] | None = None) \
        -> Iterator[dict[int, str | None]]:
    """Rows of the first sheet as {column index: text}, in order; the sheet
    is streamed, so memory stays flat however long it is.  Workbooks
    written here take a fast path; any other workbook is parsed as XML.

    With ``only``, rows after the first may lack the cells of other columns,
    which the fast path does not decode."""
    zf = zipfile.ZipFile(io.BytesIO(data))
    if zf.comment == OWN_LAYOUT_MARK:
        with zf.open("xl/worksheets/sheet1.xml") as stream:
            yield from _own_rows(stream, only)
        return
    shared = _shared_strings(zf)
    with zf.open(_first_sheet(zf)) as stream:
        for _, el in ET.iterparse(stream, events=("end",)):
            if el.tag in _ROW:
                yield _row_values(el, shared)
                el.clear()


def _relative(path: str, root: str) -> str:
    """``path`` relative to the folder ``root`` (both paths or URIs)."""
    p = local_path(path)
    if p.startswith(root + "/"):
        return p[len(root) + 1:]
    return os.path.relpath(p, root)


def _reader_task(root: str, columns: Sequence[str]):
    out_schema = pa.schema([("workbook", pa.string())]
                           + [(c, pa.string()) for c in columns])
    wanted_letters = {c: column_index(c) for c in columns
                      if re.fullmatch(r"[A-Z]{1,3}", c)}
    # Names are looked up in the header, letters are known before.
    only = sorted(set(wanted_letters.values())) \
        if columns and len(wanted_letters) == len(set(columns)) else None

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                rel = _relative(path, root)
                rows = iter_sheet_rows(content, only)
                header = next(rows, None)
                if header is None:
                    continue
                by_name = {v: i for i, v in sorted(header.items(),
                                                   reverse=True)
                           if v is not None}
                idx = [wanted_letters.get(c, by_name.get(c, -1))
                       for c in columns]
                buf = {c: [] for c in columns}
                n = 0
                for row in rows:
                    for c, i in zip(columns, idx):
                        buf[c].append(row.get(i) if i >= 0 else None)
                    n += 1
                    if n == BATCH_ROWS:
                        yield pa.RecordBatch.from_pydict(
                            {"workbook": [rel] * n, **buf}, schema=out_schema)
                        buf, n = {c: [] for c in columns}, 0
                if n:
                    yield pa.RecordBatch.from_pydict(
                        {"workbook": [rel] * n, **buf}, schema=out_schema)
    return decode


def read_workbooks(spark: SparkSession, folder: str,
                   columns: Sequence[str] = TICKET_FIELDS,
                   only: DataFrame | None = None) -> DataFrame:
    """All workbooks below ``folder`` as one table of text columns, or those
    that the ``workbook`` column of ``only`` names; others are not decoded.

    Row 1 of each sheet is the header; ``columns`` are header names or
    column letters (for example ``["J"]``).  ``workbook`` is the file's
    path relative to ``folder``.  Missing cells are NULL.
    """
    folder = qualified(spark, folder)
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true")
             .load(folder).select("path", "content"))
    schema = T.StructType([T.StructField("workbook", T.StringType())]
                          + [T.StructField(c, T.StringType()) for c in columns])
    root = local_path(folder).rstrip("/")
    if "://" not in root:
        root = os.path.abspath(root)
    if only is not None:
        names = broadcast_if_small(only.select(
            F.concat(F.lit(f"{root}/"), "workbook").alias("_file")).distinct())
        file = F.regexp_replace("path", "^file:(//)?(?=/)", "")
        files = files.join(names, file == names["_file"], "left_semi")
    return files.mapInArrow(_reader_task(root, list(columns)), schema)
