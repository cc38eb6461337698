"""Property tests: cleaning against a plain-Python statement of the rules,
calendar series against pandas, and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from furrow.functions.text import clean
from furrow.operators.calendar import date_series
from furrow.plans.staging import clean_tickets
from furrow.schemas import RAW_SCHEMA, TICKET_FIELDS

from .compare import bag

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

TEXT = st.text(alphabet=st.sampled_from(list("aBcT t\t\r\n(-:0123456789Zz+.")
                                         + ["వ", "ే", "ప", "É"]), max_size=30)

# Made-up creation texts around the real formats.
CREATED = st.one_of(
    TEXT,
    st.builds(lambda y, m, d, h, sep, tail: f"{y:04d}-{m:02d}-{d:02d}{sep}{h:02d}:15:30{tail}",
              st.integers(1999, 2025), st.integers(0, 13), st.integers(0, 32),
              st.integers(0, 25), st.sampled_from(["T", "t", " ", "", "  T"]),
              st.sampled_from(["", ".347", "Z", "+05:30", " "])))


def _rules(created: str | None):
    if created is None:
        return None, None, None
    c = created.lower().strip(" ")
    parts = c.split("t")
    time_part = parts[1] if len(parts) > 1 else None
    day = None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})( .*)?", parts[0], flags=re.S | re.A)
    if m:
        try:
            day = dt.date.fromisoformat(m.group(1))
        except ValueError:
            day = None
    hour = None
    if time_part is not None:
        h = re.match(r"([01]\d|2[0-3]):", time_part, flags=re.A)
        hour = int(h.group(1)) if h else None
    return time_part, day, hour


def _frame(spark, values, column):
    rows = []
    for i, v in enumerate(values):
        row = {c: None for c in ["workbook"] + TICKET_FIELDS}
        row["workbook"] = f"w{i}"
        row[column] = v
        rows.append(row)
    return spark.createDataFrame(rows, RAW_SCHEMA)


@SETTINGS
@given(st.lists(st.one_of(st.none(), CREATED), min_size=1, max_size=40))
def test_created_rules(spark, values):
    got = {r.workbook: (r.createdTime, r.convertedDate, r.createdHour)
           for r in clean_tickets(_frame(spark, values, "CreatedOn")).collect()}
    for i, v in enumerate(values):
        assert got[f"w{i}"] == _rules(v), v


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_clean_matches_rules_and_is_idempotent(spark, values):
    staged = clean_tickets(_frame(spark, values, "BlockName"))
    got = {r.workbook: r.BlockName for r in staged.collect()}
    for i, v in enumerate(values):
        want = None if v is None else v.lower().strip(" ")
        assert got[f"w{i}"] == want
    twice = staged.select("workbook", clean(clean("BlockName")).alias("b"))
    assert {r.workbook: r.b for r in twice.collect()} == got


FREQS = ["D", "B", "W", "W-FRI", "M", "MS", "Q", "QS", "Y", "YS", "3D", "12H"]
PANDAS = {"M": "ME", "Q": "QE", "Y": "YE", "12H": "12h"}


@SETTINGS
@given(st.dates(dt.date(2019, 1, 1), dt.date(2025, 12, 31)),
       st.integers(0, 900), st.sampled_from(FREQS))
def test_series_equals_pandas(spark, start, days, freq):
    end = start + dt.timedelta(days=days)
    got = [r.ts for r in date_series(spark, start.strftime("%Y/%m/%d"),
                                     end.strftime("%Y/%m/%d"), freq)
           .orderBy("ts").collect()]
    want = list(pd.date_range(start, end, freq=PANDAS.get(freq, freq))
                .to_pydatetime())
    assert got == want


def test_staging_does_not_depend_on_partitioning(spark, sf001):
    from furrow import jobs
    inp = jobs.Inputs(spark, sf001)
    one = inp.staged(inp.raw.repartition(1))
    many = inp.staged(inp.raw.repartition(13))
    assert bag(map(tuple, one.collect())) == bag(map(tuple, many.collect()))
    assert many.count() == inp.raw.count()


# Arbitrary text, including control characters, CR/LF, XML specials,
# surrogate-free astral characters and literal escape-like sequences.
CELL = st.one_of(
    st.none(),
    st.text(st.characters(exclude_categories=("Cs",)), max_size=40),
    st.sampled_from(["_x000D_", "_x005F_x0041_", "a_xZZZZ_b", "\r", "\r\n",
                     " ", "", "&amp;", "<row>", "</row>"]))


@SETTINGS
@given(st.lists(st.tuples(CELL, CELL), min_size=1, max_size=25))
def test_workbook_round_trip_any_text(spark, cells):
    from furrow.session import run_folder
    from furrow.sources.workbook import read_workbooks, write_workbooks
    rows = [(f"d/{i % 3}.xlsx", a, b) for i, (a, b) in enumerate(cells)]
    df = spark.createDataFrame(rows, "workbook string, A string, B string")
    folder = run_folder(spark, "wb-prop")
    write_workbooks(df, folder, ["A", "B"]).collect()
    back = read_workbooks(spark, folder, ["A", "B"]).collect()
    assert bag(map(tuple, back)) == bag(rows)


COORD = st.text(alphabet=st.sampled_from(list("0123456789.+-eE NA,")),
                max_size=12)


@SETTINGS
@given(st.lists(st.one_of(COORD, st.sampled_from(
    ["17.5", " 17.5 ", "N.A", "1e3", ".5", "5.", "+81", "1,5", "17.5.1"])),
    min_size=1, max_size=30))
def test_coordinate_parsing(spark, values):
    from furrow.operators.blocks import parse_coordinate

    def rule(text):
        if re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", text,
                        flags=re.A):
            return float(text.strip())
        return None
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                               "i int, v string")
    got = {r.i: r.c for r in df.select(
        "i", parse_coordinate("v").alias("c")).collect()}
    for i, v in enumerate(values):
        assert got[i] == rule(v), v
