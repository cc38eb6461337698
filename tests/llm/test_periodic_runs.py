"""Periodic runs against a search over all starts and periods."""

from __future__ import annotations

import random

from furrow.llm.periodic_runs import find_periodic_runs, periodic_runs

from .rows import documents, empty, prose


def brute_force(text: str, length: int, repeats: int) -> list:
    words = text.split()
    n, found = len(words), {}
    for q in range(1, n // repeats + 1):
        start = 0
        for i in range(q, n + 1):
            if i == n or words[i] != words[i - q]:
                if i - start >= max(length, repeats * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((s, size, q) for (s, size), q in found.items()),
                  key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(3)
    texts = []
    for case in range(300):
        words = []
        while len(words) < rng.randint(1, 90):
            unit = [rng.choice("abc"[:rng.randint(1, 3)])
                    for _ in range(rng.randint(1, 7))]
            words += unit * rng.randint(1, 6)
        texts.append(" ".join(words))
    texts += ["", "x", "a " * 200, "a b " * 100 + "a a " * 50]
    for length, repeats in ((6, 2), (8, 3), (24, 3)):
        got = periodic_runs([t.encode() for t in texts], length, repeats)
        for text, runs in zip(texts, got):
            assert runs == brute_force(text, length, repeats), text


def test_runs_of_documents(spark):
    unit = " ".join(f"w{i}" for i in range(10))
    texts = [prose(1), f"go {unit}\n{unit}  {unit} w0 end", "é " * 30,
             prose(2, 3000)]
    got = {r.doc_id: r for r in
           find_periodic_runs(documents(spark, texts)).collect()}
    assert len(got) == len(texts) + 4
    assert [tuple(r) for r in got[1].runs] == [(1, 31, 10)]
    assert got[1].collapsed == f"go {unit} end"
    assert tuple(got[1].strongest) == (1, 31, 10)
    assert (tuple(got[2].strongest), got[2].collapsed) == ((0, 30, 1), "é")
    assert got[3].collapsed == texts[3]
    for i in (0, 3, 900, 901, 902, None):
        assert got[i].runs == [] and got[i].strongest is None
    assert got[900].collapsed == got[902].collapsed == ""
    assert find_periodic_runs(empty(spark)).count() == 0
