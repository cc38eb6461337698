"""Ranked search against scores written out word by word."""

from __future__ import annotations

import math
import re
from collections import Counter

from furrow.llm import lexical_search
from furrow.llm.lexical_search import search_documents

from .rows import documents, empty, prose


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, queries, most):
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item in sorted({i for i, _ in queries}):
        own = {t for i, text in queries if i == item for t in terms(text)}
        scores = []
        for doc_id, count in held:
            m = 50 + 50 * sum(count.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                * (1000000000 * count[t] // (1000 * count[t] + 20 * m))
                for t in own if count[t])
            if score:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id)
                in enumerate(sorted(scores)[:most], 1)]
    return out


def test_ranks_match_brute_force(spark, monkeypatch):
    common = "la de the of, "
    texts = [prose(i % 40, 30 + i) + common * (i % 5) + prose(i + 1, 20)
             for i in range(150)] + ["Été été la", "LA la", "1 2 3", "?! ..."]
    docs = documents(spark, texts)
    queries = [(i, common + prose(i, 25)) for i in range(0, 12)]
    queries += [(50, "été THE 2"), (51, ""), (52, None), (53, "nowhere"),
                (50, "de"), (-1, "la")]
    table = spark.createDataFrame(queries, "item_id long, text string")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for most, at_once in ((5, 200_000), (50, 100)):
        monkeypatch.setattr(lexical_search, "_WORDS_AT_ONCE", at_once)
        got = search_documents(docs.repartition(3), table, most).collect()
        assert sorted(map(tuple, got)) == brute_force(rows, queries, most)


def test_no_rows(spark):
    queries = spark.createDataFrame([(1, "la")], "item_id long, text string")
    assert search_documents(empty(spark), queries).count() == 0
    assert search_documents(documents(spark, ["la"]),
                            queries.limit(0)).count() == 0
