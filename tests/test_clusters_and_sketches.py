"""Clusters against brute force, and sketch guarantees against exact
counts."""

from __future__ import annotations

import datetime
import random
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from furrow import jobs
from furrow.operators.components import connected_components
from furrow.operators import similarity
from furrow.operators.similarity import jaccard_clusters, name_clusters
from furrow.plans import periods


def _lev1(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _components(items, linked):
    parent = {x: x for x in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    items = list(items)
    for i, a in enumerate(items):
        for b in items[i + 1:]:
            if linked(a, b):
                parent[find(a)] = find(b)
    groups = {}
    for x in items:
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_name_clusters_match_brute_force(spark):
    names = ["yadugopalle", "yadugopale", "yadu gopalle", "yadu-gopalle",
             "bonabovaram", "bonabovaramm", "ab", "ba", "abc", "xyz",
             "n. jadunukonda", "n jadunukonda", "jadunukonda", "z", "y",
             "12", "34"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.cluster_id for r in name_clusters(df).collect()}

    def form(x):
        return re.sub(r"[^A-Za-z]", "", x)
    want = _components(names, lambda a, b: _lev1(form(a), form(b)))
    assert got == want


def test_jaccard_clusters_match_brute_force(spark):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(12)]
    texts = set()
    while len(texts) < 60:
        texts.add(" ".join(rng.sample(vocab, rng.randint(2, 7))))
    texts |= {"a b c d e", "a b c d e f", "e d c b a", "a  b c d e\r"}
    texts = sorted(texts)
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.cluster_id for r in jaccard_clusters(df).collect()}

    def wset(t):
        return set(t.split())
    eligible = [t for t in texts if len(t.split()) >= 3]

    def linked(a, b):
        x, y = wset(a), wset(b)
        return 5 * len(x & y) >= 4 * len(x | y)
    comp = _components(eligible, linked)
    sizes = Counter(comp.values())
    want = {t: c for t, c in comp.items() if sizes[c] >= 2}
    assert got == want


def test_common_words_do_not_pair_all_their_texts(spark):
    # Two words are in every text, and no word is rare.
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(24)]
    texts = {" ".join(["spray", "crop", *rng.sample(vocab, rng.randint(3, 8))])
             for _ in range(300)}
    texts |= {f"{t} more" for t in sorted(texts)[:40]} | {"a a a", "a a a a"}
    texts = sorted(texts)
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.cluster_id
           for r in jaccard_clusters(df, group_limit=5).collect()}
    comp = _components(texts, lambda a, b: 5 * len(set(a.split()) & set(
        b.split())) >= 4 * len(set(a.split()) | set(b.split())))
    sizes = Counter(comp.values())
    assert got == {t: c for t, c in comp.items() if sizes[c] >= 2}

    _, sets = similarity._word_sets(df, Fraction(4, 5), 3, 4)
    split = similarity._candidates(sets, Fraction(4, 5), 4, 5).count()
    whole = similarity._candidates(sets, Fraction(4, 5), 1, 5).count()
    assert split < whole / 4 and split < len(texts) ** 2 / 40


def test_connected_components_chain(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    edges += [("m1", "m2")]
    e = spark.createDataFrame(edges, "u string, v string")
    nodes = spark.createDataFrame([(x,) for pair in edges for x in pair]
                                  + [("lonely",)], "node string")
    got = {r.node: r.component for r in
           connected_components(nodes, e).collect()}
    assert got["n040"] == "n000" and got["m2"] == "m1"
    assert got["lonely"] == "lonely"


def test_question_sketches_merge_to_any_period(spark, sf001, tmp_path):
    place = str(tmp_path / "sketches")
    got = {(r.DistrictName, r.period, r.begins): r for r in
           jobs.distinct_questions_by_period(spark, sf001, place).collect()}
    staged = jobs.Inputs(spark, sf001).staged().cache()
    dated = staged.where("convertedDate is not null")
    counted = [F.count(F.lit(1)).alias("tickets"),
               F.count_distinct("QueryText").alias("n")]
    found = 0
    for period in ("month", "quarter", "year"):
        begins = F.trunc("convertedDate", period).alias("begins")
        for r in dated.groupBy("DistrictName", begins).agg(*counted).collect():
            mine = got[r.DistrictName, period, r.begins]
            assert mine.tickets == r.tickets
            assert abs(mine.distinct_questions - r.n) <= 0.04 * r.n + 0.5
            found += 1
    assert found == len(got)

    first, last = datetime.date(2024, 2, 10), datetime.date(2024, 5, 3)
    stored = periods.read_question_sketches(spark, place)
    exact = dated.where(F.col("convertedDate").between(first, last)) \
        .agg(*counted).first()
    span = periods.questions_between(stored, first, last).first()
    assert span.tickets == exact.tickets
    assert abs(span.distinct_questions - exact.n) <= 0.04 * exact.n
    staged.unpersist()


def test_question_sketches_of_a_workbook_are_replaced(spark, tmp_path):
    day = datetime.date(2024, 3, 1)
    schema = ("DistrictName string, convertedDate date, QueryText string, "
              "workbook string")
    place = str(tmp_path / "sketches")

    def stored():
        return {(r.DistrictName, r.begins): (r.tickets, r.distinct_questions)
                for r in periods.questions_by_period(
                    periods.read_question_sketches(spark, place))
                .where("period = 'month'").collect()}
    periods.publish_question_sketches(spark.createDataFrame(
        [("a", day, "q1", "w1"), ("a", day, "q1", "w2"), ("a", day, "q2", "w2"),
         ("a", None, "q3", "w2"), (None, day, None, "w3")], schema), place)
    assert stored() == {("a", day): (3, 2), (None, day): (1, 0)}
    again = spark.createDataFrame([("a", day, "q4", "w2")], schema)
    periods.publish_question_sketches(again, place, spark.createDataFrame(
        [("w2",), ("w3",)], "workbook string"))
    assert stored() == {("a", day): (2, 2)}
    periods.publish_question_sketches(again.limit(0), place)
    assert stored() == {}
