"""The whole corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline

from .rows import documents, empty, prose


def test_stages(spark, tmp_path):
    item = prose(70, 40)
    texts = [prose(i) for i in range(30)]
    texts += [texts[1], texts[2].replace(" ", "  ", 3),
              texts[5] + " " + item, prose(80) + " mail a@b.org"]
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        rows = out.collect()
        kept[name] = rows
        if name != "source mixing":
            assert out.columns == docs.columns
            docs = spark.createDataFrame(rows, docs.schema)
    ids = [[r.doc_id for r in rows] for rows in kept.values()]
    assert {0, 1, 2, 30, 31, 32, 33} <= set(ids[0])
    assert not {900, 901, 902} & set(ids[0])
    assert sorted(i for i in ids[1] if i is not None) == [
        i for i in range(34) if i not in (30, 31)]
    assert 32 not in ids[2] and 5 in ids[2]
    text = next(r.text for r in kept["personal data"] if r.doc_id == 33)
    assert text.endswith("mail [EMAIL]")
    assert set(ids[4]) <= set(ids[3]) and ids[4]


def test_stages_take_other_columns_and_empty_tables(spark, tmp_path):
    docs = documents(spark, [prose(i) for i in range(6)]).drop("n_chars") \
        .withColumnRenamed("score", "lang_pred")
    spark.createDataFrame([(1, prose(9, 30))], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.count() <= docs.count()
        assert set(docs.columns) <= set(out.columns)
        none = stage(spark, empty(spark), str(tmp_path))
        assert none.count() == 0, name
