"""Training-data jobs over a folder of tables (documents, labels, benchmark,
embeddings, conversations), each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import fold
from .decontaminate import find_contamination
from .language_id import fit_languages, identify_languages
from .language_model import score_documents
from .lexical_search import search_documents
from .neighbour_graph import link_vectors
from .ngram_join import find_near_duplicates
from .personal_data import find_personal_data
from .quality_rules import apply_quality_rules
from .repeated_passages import remove_repeated_passages
from .source_mixing import mix_sources
from .toxicity import fit_toxicity, score_toxicity


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with its host's."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held
    out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id")) == 0
    model = fit_languages(docs.where(~held_out))
    return identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model) \
        .drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels; a fifth of the
    documents is held out."""
    docs = read_table(spark, data_dir, "documents") \
        .select("doc_id", "text",
                (fold(F.col("doc_id")) == 0).alias("held_out"))
    labels = read_table(spark, data_dir, "labels") \
        .where(fold(F.col("doc_id")) != 0)
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share they hold."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark")).drop("text_key")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled to even out sources, languages and topics."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")) \
        .drop("class_key", "text_key")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated 400-byte strings."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out."""
    part = fold(F.col("doc_id"))
    return score_documents(
        read_table(spark, data_dir, "documents"), part != 1, part == 2) \
        .withColumn("held_out", part == 1)


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector, by cosine within its label."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(read_table(spark, data_dir, "documents"),
                            read_table(spark, data_dir, "benchmark"))
