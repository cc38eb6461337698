"""Workbook codec: exact round trips and a hand-assembled workbook."""

from __future__ import annotations

import os
import zipfile

from furrow.session import run_folder
from furrow.sources import storage
from furrow.sources.workbook import (_SheetWriter, column_index,
                                     column_letter, iter_sheet_rows,
                                     read_workbooks, write_workbooks)

# Made-up cell values chosen to stress escaping, not real tickets.
ODD_TEXTS = [
    "వేప నూనె\nరెండో వాక్యం", "a < b & c > d", "  padded  ", "\ttab\t",
    "cr\r\nlf", "lone\rcr", "", "_x000D_ literal", "quote \" and '",
    "ctrl\x01char", "😀 emoji", "_x0000_x0000_", "_xABCD\x01",
    "_x005F_",
]


def test_column_letters():
    assert [column_letter(i) for i in (0, 9, 25, 26, 701, 702)] == \
        ["A", "J", "Z", "AA", "ZZ", "AAA"]
    assert column_index("J5") == 9 and column_index("AA12") == 26


def test_round_trip_exact(spark):
    cols = ["Season", "KccAns", "BlockName"]
    rows = []
    for i, text in enumerate(ODD_TEXTS):
        rows.append((f"0101/2024_{i % 3 + 1}extracts.xlsx", text,
                     None if i % 4 == 0 else text, str(i)))
    df = spark.createDataFrame(
        rows, "workbook string, Season string, KccAns string, BlockName string")
    folder = run_folder(spark, "wb-test")
    manifest = write_workbooks(df, f"{folder}/out", cols).collect()
    from collections import Counter
    assert sorted((m.workbook, m.rows) for m in manifest) == \
        sorted(Counter(r[0] for r in rows).items())
    back = read_workbooks(spark, f"{folder}/out", cols)
    assert sorted(map(tuple, back.collect()), key=repr) == \
        sorted(rows, key=repr)


def test_only_wanted_cells_are_decoded(tmp_path):
    """Rows without the wanted cell, or without any, still count."""
    rows = [["a", text, None if i % 3 else text]
            for i, text in enumerate(ODD_TEXTS)] + [[None] * 3]
    sheet = _SheetWriter(f"{tmp_path}/a.xlsx", ["x", "y", "z"])
    for row in rows:
        sheet.add(row)
    sheet.close()
    data = (tmp_path / "a.xlsx").read_bytes()
    header, *got = iter_sheet_rows(data, [2])
    assert header == {0: "x", 1: "y", 2: "z"}
    assert got == [{} if z is None else {2: z} for _, _, z in rows]
    assert list(iter_sheet_rows(data))[1:] == [
        {i: v for i, v in enumerate(row) if v is not None} for row in rows]


def test_header_only_workbook(spark):
    folder = run_folder(spark, "wb-empty")
    empty = spark.createDataFrame([], "workbook string, Season string")
    names = spark.createDataFrame([("0102/2024_7extracts.xlsx",)],
                                  "workbook string")
    (m,) = write_workbooks(empty, f"{folder}/out", ["Season"],
                           names=names).collect()
    assert (m.workbook, m.rows) == ("0102/2024_7extracts.xlsx", 0)
    assert os.path.exists(f"{folder}/out/0102/2024_7extracts.xlsx")
    assert read_workbooks(spark, f"{folder}/out", ["Season"]).count() == 0


def _hand_made(path: str) -> None:
    """A workbook written by hand: shared strings, an inline string, a
    number, a skipped cell and a rich-text run."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    shared = (f'<sst xmlns="{main}" count="4" uniqueCount="4">'
              "<si><t>BlockName</t></si><si><t>Crop</t></si>"
              '<si><t xml:space="preserve"> YADU </t></si>'
              "<si><r><t>Paddy </t></r><r><t>(Dhan)</t></r></si></sst>")
    sheet = (f'<worksheet xmlns="{main}"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>1</v></c>'
             '<c r="J1" t="s"><v>0</v></c></row>'
             '<row r="2"><c r="A2" t="s"><v>3</v></c>'
             '<c r="J2" t="s"><v>2</v></c></row>'
             '<row r="3"><c r="J3"><v>0</v></c></row>'
             '<row r="4"><c r="A4" t="inlineStr"><is><t>x &amp; y</t></is></c>'
             "</row></sheetData></worksheet>")
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/sharedStrings.xml", shared)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)


def test_reads_hand_made_workbook(spark):
    folder = run_folder(spark, "wb-hand")
    os.makedirs(f"{folder}/in/0101")
    _hand_made(f"{folder}/in/0101/2023_5extracts.xlsx")
    rows = read_workbooks(spark, f"{folder}/in", ["Crop", "BlockName"]).collect()
    assert [tuple(r) for r in rows] == [
        ("0101/2023_5extracts.xlsx", "Paddy (Dhan)", " YADU "),
        ("0101/2023_5extracts.xlsx", None, "0"),
        ("0101/2023_5extracts.xlsx", "x & y", None)]
    by_letter = read_workbooks(spark, f"{folder}/in", ["J"]).collect()
    assert [r.J for r in by_letter] == [" YADU ", "0", None]


def test_rollover_and_limit(spark):
    import pytest
    rows = [("0101/2024_8extracts.xlsx", str(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "workbook string, Season string")
    folder = run_folder(spark, "wb-roll")
    manifest = write_workbooks(df, f"{folder}/out", ["Season"],
                               rollover=True, max_rows=4).collect()
    assert sorted((m.workbook, m.rows) for m in manifest) == [
        ("0101/2024_8extracts.xlsx", 3), ("0101/2024_8extracts_2.xlsx", 3),
        ("0101/2024_8extracts_3.xlsx", 1)]
    back = read_workbooks(spark, f"{folder}/out", ["Season"]).collect()
    assert sorted(int(r.Season) for r in back) == list(range(7))
    with pytest.raises(Exception, match="more rows than a sheet holds"):
        write_workbooks(df, f"{folder}/strict", ["Season"],
                        max_rows=4).collect()


def test_only_named_workbooks_are_decoded(spark):
    folder = run_folder(spark, "wb-only")
    rows = spark.createDataFrame(
        [("0101/a.xlsx", "kharif"), ("0102/a.xlsx", "rabi")],
        "workbook string, Season string")
    write_workbooks(rows, f"{folder}/out", ["Season"]).collect()
    # Made-up damage: no workbook at all.
    with open(f"{folder}/out/0102/a.xlsx", "wb") as broken:
        broken.write(b"not a workbook")
    back = read_workbooks(spark, f"{folder}/out", ["Season"],
                          only=rows.where("Season = 'kharif'"))
    assert [tuple(r) for r in back.collect()] == [("0101/a.xlsx", "kharif")]


def test_s3_connector_names():
    assert storage.arrow_uri("s3a://bucket/a b") == "s3://bucket/a b"
    assert storage.arrow_uri("gs://bucket/s3a://") == "gs://bucket/s3a://"
