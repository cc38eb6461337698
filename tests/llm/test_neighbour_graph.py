"""Linked vectors against all pairs."""

from __future__ import annotations

import numpy as np

from furrow.llm.neighbour_graph import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def brute_force(rows, threshold=0.93):
    good = [(i, np.array(v, float), label) for i, (_, v, label, _)
            in enumerate(rows) if label is not None and v
            and None not in v and np.isfinite(v).all() and any(v)]
    links, low = [0] * len(rows), [r[0] for r in rows]
    joined = []
    for a, (i, x, own) in enumerate(good):
        for j, y, label in good[:a]:
            if own == label and len(x) == len(y) and \
                    x @ y >= threshold * np.sqrt(x @ x) * np.sqrt(y @ y):
                links[i] += 1
                links[j] += 1
                joined.append((i, j))
    changed = True
    while changed:
        changed = False
        for i, j in joined:
            least = min((v for v in (low[i], low[j]) if v is not None),
                        default=None)
            if low[i] != least or low[j] != least:
                low[i] = low[j] = least
                changed = True
    return sorted(((r[0], n, c, r[0] == c) for r, n, c in
                   zip(rows, links, low)), key=str)


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)

    def near(x, spread, n):
        return [x + spread * rng.standard_normal(x.size) for _ in range(n)]
    rows = []
    for label in (1, 2):
        vectors = list(rng.standard_normal((500, 32)))
        for i in range(40):    # pairs
            vectors += near(vectors[i], 0.15, 1)
        vectors += near(vectors[50], 0.05, 700 if label == 1 else 9)
        vectors += near(vectors[51], 0.0, 60)
        vectors += near(vectors[52], 0.27, 90)    # some linked, some not
        vectors += near(vectors[53], 0.16, 60)
        rows += [(len(rows) + i, v.tolist(), label, "x")
                 for i, v in enumerate(vectors)]
    rows = [rows[i] for i in rng.permutation(len(rows))]
    one = rows[0][1]
    rows += [rows[0], (9001, None, 1, None), (9002, [0.0] * 32, 1, None),
             (9003, [None] + one[1:], 1, None), (9004, one, None, None),
             (9005, [float("nan")] + one[1:], 1, None), (9006, [], 1, None),
             (9007, one[:5], 1, None), (9008, one[:5], 1, None),
             (None, one, 1, None), (9009, [float("inf")] * 32, 1, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, link_vectors(table).collect()), key=str)
    rows = [tuple(r) for r in table.collect()]
    expected = brute_force(rows)
    assert len(got) == len(expected)
    found, wanted = (sum(r[1] for r in x) for x in (got, expected))
    assert 0.999 * wanted <= found <= wanted
    assert sum(a == b for a, b in zip(got, expected)) >= 0.98 * len(got)


def test_no_rows(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    none = spark.createDataFrame([(1, None, None, None)], SCHEMA)
    assert [tuple(r) for r in link_vectors(none).collect()] == [
        (1, 0, 1, True)]
