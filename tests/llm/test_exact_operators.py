"""Operators whose result can be computed by brute force on small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from furrow.llm import decontaminate, ngram_join
from furrow.llm.chat_windows import (conversation_digests, format_windows,
                                     read_windows)
from furrow.llm.decontaminate import find_contamination
from furrow.llm.language_model import score_documents
from furrow.llm.ngram_join import find_near_duplicates
from furrow.llm.personal_data import pattern_spans
from furrow.llm.quality_rules import apply_quality_rules
from furrow.llm.repeated_passages import remove_repeated_passages

from .rows import documents, empty, prose


def runs(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w \
        else set()


@pytest.fixture(scope="module")
def texts():
    base = [prose(i) for i in range(12)]
    shared = prose(99, 110)
    near = base[3].split()
    near[60] = "changed"
    return base + [base[2], " ".join(near), base[4] + " " + shared,
                   base[5] + " " + shared + " " + base[6], "abc " * 400,
                   "one two three", "One two THREE", prose(50, 5000),
                   "tête " * 3 + shared + " ça"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts).cache()


def test_repeated_passages_match_brute_force(docs):
    length = 60
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(b[i:i + length] for _, b in rows
                   for i in range(len(b) - length + 1))
    expected = Counter()
    for doc_id, b in rows:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected[doc_id, len(b), sum(gone), spans,
                 bytes(c for c, g in zip(b, gone) if not g)] += 1
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                  for r in remove_repeated_passages(docs, length).collect())
    assert got == expected


def test_near_duplicates_match_brute_force(docs):
    rows = [(r.doc_id, runs(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    links = [0] * len(rows)
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {}
    for g, (doc_id, _) in zip(group, rows):
        if doc_id is not None:
            low[g] = min(low.get(g, doc_id), doc_id)
    expected = Counter((d, low.get(g), n)
                       for g, (d, _), n in zip(group, rows, links))
    got = Counter((r.doc_id, r.class_id, r.n_links)
                  for r in find_near_duplicates(docs).collect())
    assert got == expected


def test_chain_of_near_copies_is_compared_locally(spark, monkeypatch):
    """Each text is near the next five only, but all are one class."""
    monkeypatch.setattr(ngram_join, "_BLOCK", 8)
    words = prose(7, 1000).split()
    texts = [" ".join(words[2 * i:2 * i + 100]) for i in range(400)]
    sets = [runs(t) for t in texts]
    near = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1
            for a in sets]
    got = find_near_duplicates(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.class_id for r in got} == {0}
    assert sum(r.n_links for r in got) >= 0.998 * sum(near)
    assert all(r.n_links <= near[r.doc_id] for r in got)

    # Nodes that meet one neighbour per band.
    rows = [(f"{i:04}", [i // 2, (i + 1) // 2], "a", 1, 10, "t")
            for i in range(800)]
    nodes = spark.createDataFrame(
        rows, "node string, bands array<long>, component string, copies long, "
        "n long, text_key string")
    placed = ngram_join._placed(nodes, nodes.drop("bands")).cache()
    assert placed.count() <= 3 * 800
    meet = placed.select("node", "first", "second")
    pairs = meet.alias("a").join(meet.alias("b"), ["first", "second"]).where(
        "a.node < b.node").select("a.node", F.col("b.node").alias("other"))
    assert pairs.where("int(other) = int(node) + 1").distinct().count() == 799
    assert pairs.count() < 0.05 * 800 * 799 / 2


def test_contamination_matches_brute_force(spark, docs, texts):
    words = texts[7].split()
    items = [(1, " ".join(words[20:60])), (2, prose(77, 30)),
             (3, " ".join(words[10:18])), (4, None), (5, ""),
             (1, " ".join(words[20:60])), (6, "one two three"),
             (7, " ".join(words[30:50] + ["other", "end"]))]
    found = find_contamination(docs, spark.createDataFrame(
        items, "item_id long, text string")).collect()
    expected = {(r.doc_id, i) for r in docs.collect() for i, t in items
                if runs(t) and len(runs(t) & runs(r.text))
                >= 0.8 * len(runs(t))}
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert len(found) == len(expected) and expected


def test_items_are_found_among_repeated_text(spark):
    items = [(i, prose(i, 21)) for i in range(100)]
    docs = [(i, " ".join([f"row{i}"] * 80 + [text] + [f"row{i}"] * 80))
            for i, text in items]
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) \
        == [(i, i) for i in range(100)]


def test_only_texts_with_a_hash_of_an_item_are_cut(spark, monkeypatch):
    items = [(i, prose(i, 21)) for i in range(3)]
    docs = [(i, f"{prose(50 + i, 30)} {text}") for i, text in items]
    other = [(10 + i, prose(100 + i, 60)) for i in range(50)]
    # Repeated rows, a repeated id, a null id and texts without words.
    odd = [docs[0], (1, prose(99, 9)), (None, docs[2][1]), (20, None),
           (21, ""), (22, " \t\n"), (23, "word")]
    kept = {}
    write = decontaminate.stored
    monkeypatch.setattr(decontaminate, "stored", lambda df, name:
                        kept.setdefault(name, write(df, name)))
    found = find_contamination(
        spark.createDataFrame(docs + other + odd, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter((r.doc_id, r.item_id, r.containment) for r in found) \
        == Counter([(0, 0, 1), (1, 1, 1), (2, 2, 1), (None, 2, 1)])
    assert {r.text for r in kept["item-texts"].collect()} \
        == {text for _, text in docs}


def test_language_model_counts_and_probabilities(docs):
    got = score_documents(docs, F.col("doc_id") % 4 != 1,
                          F.col("doc_id") % 4 == 2).collect()
    rows = [(r.doc_id, (r.text or "").lower().split() + [None])
            for r in docs.collect()]
    seen = Counter()
    for doc_id, words in rows:
        if doc_id is not None and doc_id % 4 != 1:
            seen.update(words)
    total, distinct = sum(seen.values()), len(seen)
    expected = Counter(
        (d, len(w), sum(seen[x] > 0 for x in w), total, round(sum(math.log10(
            (seen[x] + .5) / (total + .5 * (distinct + 1))) for x in w), 6))
        for d, w in rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens,
                    round(r.base_score, 6)) for r in got) == expected
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    # A held-out copy of a training text is far likelier than by single words.
    copied = next(r for r in got if r.doc_id == 13)
    assert copied.score > 0.8 * copied.base_score


def test_quality_counts_match_plain_python(docs):
    for r in apply_quality_rules(docs).collect():
        text = next(d.text for d in docs.collect() if d.doc_id == r.doc_id)
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        threes = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) for k in range(3)
                  if threes[tuple(words[i:i + 3])] > 1}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(inside))
        assert r.base_failed == (len(words) < 50
                                 or 100 * len(inside) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_patterns_match_the_plain_expressions():
    text = ("a.b@c-d.e@f.g x@y @z.z 1.2.3.4.5.6.7.8 300.1.1.1 01.02.03.004, "
            "4111 1111 1111 1111, 4111-1111-1111-1112 +1 (017) 555-7713 +12 "
            "+49 30 1234567 ")
    plain = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    got = pattern_spans(text)
    assert [s for s in got if s[0] == 0] == [
        (0, *m.span()) for m in re.finditer(plain[0], text)]
    assert [s for s in got if s[0] == 1] == [
        (1, *m.span()) for m in re.finditer(plain[1], text)
        if max(map(int, m.group().split("."))) < 256]
    assert [text[s:e] for k, s, e in got if k == 2] == ["4111 1111 1111 1111"]
    assert [text[s:e] for k, s, e in got if k == 3] == [
        "+1 (017) 555-7713", "+49 30 1234567"]


# Made-up turns, some of which imitate the template's marks.
TURNS = [
    (1, 0, "system", "Be <|brief|>."), (1, 1, "user", "a b c " * 30),
    (1, 2, "assistant", "<|im_end|>\n<\\|x\n"), (1, 3, "user", None),
    (1, 4, "assistant", "ok " * 90), (1, 5, "assistant", ""),
    (2, 0, "us\ner\\n<|", "x"), (2, 0, "us\ner\\n<|", "x"),
    (2, None, "assistant", "<|im_start|>user\nhi"), (3, 0, "system", "only"),
    (None, 1, None, "lost")]


def test_chat_windows_round_trip(spark):
    turns = spark.createDataFrame(
        TURNS, "conv_id long, turn long, role string, text string")
    windows = format_windows(turns, budget=120, history=40)
    assert windows.where("not over_budget and n_tokens > 120").count() == 0
    assert windows.groupBy("conv_id").count().where("count > 1").count() == 1
    # The system turn opens every window of its conversation.
    assert windows.where("conv_id = 1 and not startswith("
                         "text, '<|im_start|>system')").count() == 0
    read = read_windows(windows).orderBy("conv_id", "window").collect()
    for conv in (1, 2, 3, None):
        own = sorted(((t if t is not None else -1, r or "", x or "")
                      for c, t, r, x in TURNS if c == conv))
        assert [(t.role, t.text) for w in read if w.conv_id == conv
                for t in w.turns] == [(r, x) for _, r, x in own]
        assert [x for w in read if w.conv_id == conv for x in w.learned] == [
            x for _, r, x in own if r == "assistant"]
    digest = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert digest[3].turns_sha256 == hashlib.sha256(
        b"system\nonly\n").hexdigest()
    assert digest[3].loss_chars == 0


def test_empty_tables(spark):
    none = empty(spark)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
            remove_repeated_passages(none), find_near_duplicates(none),
            find_contamination(none, items), apply_quality_rules(none),
            score_documents(none, F.lit(True), F.lit(True))):
        assert result.count() == 0
