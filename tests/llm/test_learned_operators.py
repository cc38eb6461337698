"""Operators with a trained model: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from furrow.llm import source_mixing
from furrow.llm.language_id import fit_languages, identify_languages
from furrow.llm.personal_data import (KINDS, all_spans, find_personal_data,
                                      mask_personal_data, train_spans)
from furrow.llm.quality_rules import fit_beta_prior
from furrow.llm.source_mixing import mix_sources
from furrow.llm.topics import (_distinct_words, _word_vectors, fit_topics,
                               topic_of)
from furrow.llm.toxicity import fit_toxicity, score_toxicity

from .rows import documents, empty, prose


def found(text):
    return [(KINDS[k], text[s:e]) for k, s, e in
            all_spans(text, train_spans())[1]]


@pytest.mark.parametrize("text, expected", [
    ("call +1 (826) 555-4081 190.137.223.204 now",
     [("ip", "190.137.223.204"), ("phone", "+1 (826) 555-4081")]),
    ("2353820953013745 4550997810720808",
     [("card", "2353820953013745"), ("card", "4550997810720808")]),
    ("4550 9978 1072 0808 12 27, +1 (826) 555-4081 10.1.2.3",
     [("ip", "10.1.2.3"), ("card", "4550 9978 1072 0808"),
      ("phone", "+1 (826) 555-4081")]),
    ("to anna@müller.de, пётр@почта.рф.",
     [("email", "anna@müller.de"), ("email", "пётр@почта.рф")]),
    ("größe@höher or @zoë at 5@é", []),
    ("in 2023-05-01 at 10 20 30 40 50, version 2.0.1", []),
    ("", []), ("no numbers", []), ("1" * 5000, []),
])
def test_model_separates_numbers(text, expected):
    assert found(text) == expected


def test_ordinary_numbers_are_no_cards():
    """Made-up orders, times, book numbers, table cells and years."""
    rng = random.Random(1)

    def digits(n):
        return str(rng.randrange(10 ** (n - 1), 10 ** n))
    formats = [lambda: digits(16), lambda: f"17{digits(11)}",
               lambda: f"978-{digits(1)}-{digits(5)}-{digits(3)}-{digits(1)}",
               lambda: " ".join(digits(4) for _ in range(4)),
               lambda: " ".join(f"20{digits(2)}" for _ in range(9)),
               lambda: " ".join(digits(16) for _ in range(6))]
    for write in formats:
        for _ in range(100):
            text = f"no {write()} done"
            base, spans = all_spans(text, train_spans())
            assert spans == base, text


def test_masking_and_counts(spark):
    docs = documents(spark, ["mail a@b.org or +1 (017) 555-7713.", "clean"])
    masked = {r.doc_id: r.m for r in docs.select(
        "doc_id", mask_personal_data(F.col("text")).alias("m")).collect()}
    assert masked[0] == "mail [EMAIL] or [PHONE]."
    assert masked[1] == "clean" and masked[900] is None and masked[901] == ""
    spans = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert (spans[0].n_email, spans[0].n_phone, spans[900].spans) == (1, 1, "")
    assert spans[0].spans == "email:5:12,phone:16:33"


def test_languages_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit_languages(docs.where("doc_id % 3 != 0"), per_language=60)
    held_out = identify_languages(docs.where("doc_id % 3 = 0"), model)
    assert held_out.where("lang = lang_pred").count() \
        >= 0.97 * held_out.count()
    assert held_out.where("rejected").count() <= 0.01 * held_out.count()
    foreign = "".join(map(chr, range(0x4E00, 0x5200)))
    odd = {r.doc_id: r for r in identify_languages(
        documents(spark, ["123 !?", foreign, "½ ③ ² Ⅷ"]), model).collect()}
    for i in (0, 2, 900, 901, 902):
        assert (odd[i].lang_pred, odd[i].score, odd[i].rejected) == (
            "und", 0.0, True)
    assert odd[1].rejected and odd[1].lang_pred != "und"
    nothing = identify_languages(documents(spark, ["word"]),
                                 fit_languages(empty(spark)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_texts_go_through_python_once(spark):
    """Also if rows are chosen by what the function returns."""
    docs = documents(spark, [prose(i) for i in range(3)])
    for rows in (identify_languages(docs, fit_languages(docs))
                 .where("not rejected"), _distinct_words(docs)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_every_language_is_learned(spark):
    rows = [(prose(i, 20), f"l{i % 230}") for i in range(460)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model.languages) == {lang for _, lang in rows}


def test_languages_of_copied_texts_are_learned(spark):
    copies = spark.range(50_000).select(
        F.format_string("one text %s", F.char(F.col("id") % 10 + 97)).alias("text"),
        F.format_string("l%d", F.col("id") % 10).alias("lang"))
    assert set(fit_languages(copies).languages) == {f"l{i}" for i in range(10)}


def test_toxicity_finds_the_sentence(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        sentences = prose(i, 60).split(". ")
        if i % 3 == 0:  # made-up insult
            at = rng.randrange(len(sentences))
            sentences[at] = f"you {rng.choice(['zork', 'gluff'])} " \
                + sentences[at]
        rows.append((i, ". ".join(sentences), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 200"))
    got = score_toxicity(docs.where("doc_id >= 200"), model)
    assert got.where("predicted = toxic").count() >= 95
    hit = got.where("predicted = 1")
    assert hit.where("worst_sentence rlike 'zork|gluff'").count() \
        >= 0.9 * hit.count()
    odd = score_toxicity(documents(spark, ["fine"]), model)
    assert odd.where("score between 0 and 1").count() == odd.count() == 6
    assert fit_toxicity(docs, docs.limit(0)).bias < 0


def test_mixing_reaches_targets(spark):
    rows = [(i, prose(i, 40), ["en", "fr"][i % 5 == 0], f"s{i % 4 // 3}",
             f"t{i % 7 // 5}", i) for i in range(4000)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, "
        "topic string, weight long")
    targets = {"lang": {"en": 1, "fr": 1}, "source": {"s0": 3, "s1": 1},
               "topic": {"t0": 0.6, "t1": 0.4}}
    mixed = mix_sources(docs, targets).cache()
    total = mixed.agg(F.sum("n_tokens")).first()[0]
    for margin, wanted in targets.items():
        for r in mixed.groupBy(margin).agg(F.sum("n_tokens")).collect():
            assert abs(r[1] / total - wanted[r[0]] / sum(wanted.values())) \
                < 0.04
    again = mix_sources(docs, targets)
    assert again.select("doc_id").exceptAll(mixed.select("doc_id")).isEmpty()


def test_raking_matches_brute_force_and_names_what_fails(caplog):
    """Against plain scaling, cell by cell."""
    rng = random.Random(2)
    cells = pd.DataFrame([(s, lang, t, rng.randint(1, 999)) for s in "ab"
                          for lang in "xyz" for t in "pq"],
                         columns=["source", "lang", "topic", "tokens"])
    targets = {"source": {"a": .7, "b": .3}, "lang": {"x": .2, "y": .2, "z": .6},
               "topic": {"p": .5, "q": .5}}
    series = {m: pd.Series(t) for m, t in targets.items()}
    got = source_mixing.rake_in_driver(cells, series, np.ones(len(cells)), 1e-9)
    weight, total = [1.0] * len(cells), cells["tokens"].sum()
    for _ in range(500):
        for m, wanted in targets.items():
            for value, share in wanted.items():
                own = [i for i in range(len(cells)) if cells[m][i] == value]
                has = sum(weight[i] * cells["tokens"][i] for i in own) / total
                for i in own:
                    weight[i] *= share / has
    assert got == pytest.approx(weight)
    assert not caplog.records
    # Only b speaks z, so both shares can't hold.
    source_mixing.rake_in_driver(
        cells[(cells.lang != "z") | (cells.source == "b")], series,
        np.ones(len(cells) - 2))
    assert "source 'b'" in caplog.text


def test_topics_follow_the_words(spark):
    subjects = {"farm": "cow field plough seed barn", "sea": "ship wave sail",
                "law": "judge court appeal verdict"}
    rng = random.Random(3)
    rows = []
    for i in range(600):
        subject = rng.choice(list(subjects))
        words = [rng.choice(subjects[subject].split()) if rng.random() < 0.4
                 else rng.choice("the of and to in it is was on as".split())
                 for _ in range(60)]
        rows.append((" ".join(words), subject, ["en", None][i % 2]))
    docs = spark.createDataFrame(rows, "text string, subject string, lang string")
    model = fit_topics(docs, topics=3)
    named = docs.select("subject", "lang", topic_of(F.col("text"), F.col("lang"),
                                                    model).alias("topic"))
    pure = named.groupBy("lang", "topic", "subject").count() \
        .groupBy("lang", "topic").agg(F.max("count").alias("n"))
    assert pure.count() == 6
    assert pure.agg(F.sum("n")).first()[0] >= 0.9 * len(rows)


def test_topics_are_learned_from_all_texts(spark):
    """Words of 6,000 texts are counted, and a rare language has topics."""
    rows = [(f"{prose(i, 12)} {'common' if i % 3 else 'zebra'}", "en")
            for i in range(6000)]
    rows += [(f"{'ship wave sail' if i % 2 else 'cow field plough'} {prose(i, 2)}",
              "fr") for i in range(60)]
    docs = spark.createDataFrame(rows + rows[:500], "text string, lang string")
    model = fit_topics(docs)
    vectors = np.unique(_word_vectors(pd.Series([t for t, _ in rows])), axis=0)
    assert model.rarity == pytest.approx(
        np.log((1 + len(vectors)) / (1 + (vectors > 0).sum(0))), rel=1e-5)
    assert {k: len(c) for k, c in model.centres.items()} == {"en": 6, "fr": 3}


def test_rare_documents_do_not_thin_out_the_others(spark):
    rows = [(i, prose(i, 40), "xx" if i == 7 else ["en", "fr"][i % 4 == 0],
             "s", "t") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, "
                                 "source string, topic string")
    mixed = mix_sources(docs)
    assert mixed.count() > 0.75 * len(rows)
    assert mixed.where("lang = 'xx' and keep_probability = 1").count() == 1
    # More French is wanted than there is: all of it stays, English fills up.
    wanted = 100_000
    mixed = mix_sources(docs, {"lang": {"en": 1, "fr": 1}}, tokens=wanted)
    assert mixed.where("lang = 'fr'").count() == 1000
    assert mixed.agg(F.sum("n_tokens")).first()[0] \
        == pytest.approx(wanted, rel=0.04)


def test_many_cells_are_weighted_alike(spark, monkeypatch):
    rows = [(i, prose(i, 10 + i % 9), ["en", "fr", "xx"][i % 7 // 3],
             f"s{i % 11 // 4}", f"t{i % 5 // 3}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, "
                                 "source string, topic string")
    few = {r.doc_id: r.keep_probability for r in mix_sources(docs).collect()}
    monkeypatch.setattr(source_mixing, "CELLS_IN_DRIVER", 1)
    many = {r.doc_id: r.keep_probability for r in mix_sources(docs).collect()}
    assert len(few.keys() ^ many.keys()) <= 8
    assert all(few[i] == pytest.approx(many[i], rel=0.02)
               for i in few.keys() & many.keys())


def test_mixing_odd_and_empty_tables(spark):
    odd = mix_sources(documents(spark, [prose(1), prose(2)]))
    assert odd.count() <= 7
    assert mix_sources(empty(spark)).count() == 0


def test_beta_prior_grows_with_agreement():
    alike, apart = fit_beta_prior(0.2, 0.001, 0.0), fit_beta_prior(
        0.2, 0.05, 0.0)
    assert sum(alike) > sum(apart)
    assert alike[0] / sum(alike) == pytest.approx(0.2)
