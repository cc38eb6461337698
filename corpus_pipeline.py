"""From raw documents to a training corpus.

Five stages, each of which reads what the one before wrote: drop texts in no
known language, keep one of each group of near copies, drop texts that hold
benchmark items, mask personal data, and sample the rest to an even mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.common import mark_likely, stored, text_key, whole_texts
from furrow.llm.decontaminate import find_contamination
from furrow.llm.language_id import fit_languages, identify_languages
from furrow.llm.ngram_join import find_near_duplicates
from furrow.llm.personal_data import mask_personal_data
from furrow.llm.source_mixing import mix_sources
from furrow.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole rows beside the columns to decide by, so that no column of the
    documents clashes with those of an operator."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text",
                       text_key(F.col("text")).alias("text_key"))


def keep_known_languages(spark: SparkSession, docs: DataFrame,
                         data_dir: str) -> DataFrame:
    """Drop documents that are far from every language, and name the language
    of those without one."""
    model = fit_languages(docs)
    kept = identify_languages(_keyed(docs), model).where("not rejected")
    return kept.select(*(
        F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang"
        else F.col("row").getField(c).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame,
                     data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near
    copies.  Texts without words are in no group."""
    classes = stored(find_near_duplicates(docs).where("class_key is not null"),
                     "near-copies")
    groups = classes.groupBy("class_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("doc_id", "text_key")).alias("first")).where("n > 1")
    members = stored(classes.join(groups, "class_key").select(
        "text_key", F.col("doc_id").alias("id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
         & (F.col("text_key") == F.col("first.text_key"))).alias("stays"))
        .distinct(), "copy-members")
    rows = mark_likely(_keyed(docs), members, "text_key", "likely")
    likely = rows.where("likely").withColumnRenamed("text_key", "own_key")
    judged = likely.join(members, (likely["own_key"] == members["text_key"])
                         & likely["doc_id"].eqNullSafe(members["id"]), "left")
    single = judged.where("stays is null").select("row.*")
    first = judged.where("stays").dropDuplicates(["doc_id", "own_key"]) \
        .select("row.*")
    return rows.where("not likely").select("row.*").union(single).union(first)


def drop_contaminated(spark: SparkSession, docs: DataFrame,
                      data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = stored(
        find_contamination(docs, read_table(spark, data_dir, "benchmark"))
        .select("text_key").distinct(), "contaminated")
    rows = mark_likely(_keyed(docs), found, "text_key", "likely")
    return rows.where("not likely").select("row.*").union(
        rows.where("likely").join(found, "text_key", "left_anti")
        .select("row.*"))


def mask_personal(spark: SparkSession, docs: DataFrame,
                  data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = whole_texts(docs).withColumn("text", mask_personal_data(F.col("text")))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame,
                   data_dir: str) -> DataFrame:
    """Sample documents to even out sources, languages and topics."""
    return mix_sources(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal),
    ("source mixing", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
