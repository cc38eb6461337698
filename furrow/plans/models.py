"""Learned and fitted jobs: query-type classification and volume forecast."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (HashingTF, IndexToString, StringIndexer,
                                StringIndexerModel)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_index

log = logging.getLogger(__name__)


def _text(df: DataFrame) -> DataFrame:
    """Adds ``_terms``: the words of question + crop (lower case, split at
    non-word characters) and each pair of neighbouring words, computed with
    built-in expressions.  The word array is its own column first, so the
    pair lambda reads it instead of splitting the text again per pair."""
    text = F.lower(F.concat_ws(" ", F.col("QueryText"),
                               F.coalesce("Crops", F.lit(""))))
    with_words = df.withColumn(
        "_words", F.filter(F.split(text, r"(?U)\W+"),
                           lambda w: w != F.lit("")))
    words = F.col("_words")
    pairs = F.transform(
        F.arrays_zip(F.slice(words, 1, F.greatest(F.size(words) - 1,
                                                  F.lit(1))),
                     F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))),
        lambda z: F.concat(z["0"], F.lit(" "), z["1"]))
    pairs = F.when(F.size(words) > 1, pairs).otherwise(
        F.array().cast("array<string>"))
    return with_words.withColumn("_terms", F.concat(words, pairs)) \
        .drop("_words")


def query_type_pipeline(labels: StringIndexerModel) -> Pipeline:
    """Hashed words and word pairs into multinomial naive Bayes over the
    query-type labels; training is one aggregation over the rows."""
    return Pipeline(stages=[
        labels,
        HashingTF(inputCol="_terms", outputCol="_features",
                  numFeatures=1 << 18),
        NaiveBayes(featuresCol="_features", labelCol="_label",
                   predictionCol="_pred", smoothing=0.1),
    ])


@dataclass
class QueryTypeModel:
    model: PipelineModel
    labels: list[str]
    holdout_accuracy: float

    def predict(self, rows: DataFrame) -> DataFrame:
        scored = self.model.transform(_text(rows))
        to_label = IndexToString(inputCol="_pred", outputCol="predicted_type",
                                 labels=self.labels)
        return to_label.transform(scored)


def training_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("QueryType").isNotNull()
                        & F.col("QueryText").isNotNull()
                        & (F.col("QueryText") != ""))


def train_query_type(staged: DataFrame, model_path: str, seed: int = 42,
                     ) -> QueryTypeModel:
    """Measure accuracy on a random 20% of the training rows with a model of
    the others, then fit on all of them, and save that model with its labels
    and the measured accuracy under ``model_path``."""
    train = _text(training_rows(staged)).select("_terms", "QueryType")
    indexer = StringIndexer(inputCol="QueryType", outputCol="_label",
                            handleInvalid="error").fit(train)
    fit_part, held = train.randomSplit([0.8, 0.2], seed)
    tried = query_type_pipeline(indexer).fit(fit_part)
    # Accuracy in one aggregation (the multiclass evaluator would build a
    # full confusion matrix through several jobs).
    hit = (F.col("_pred") == F.col("_label")).cast("double")
    accuracy = float(tried.transform(held).agg(F.avg(hit)).collect()[0][0]
                     or 0.0)
    log.warning("query type model held-out accuracy: %.4f", accuracy)
    model = query_type_pipeline(indexer).fit(train)
    labels = list(indexer.labels)
    model.write().overwrite().save(f"{model_path}/model")
    spark = staged.sparkSession
    spark.createDataFrame(
        [(json.dumps(labels), accuracy)],
        "labels string, holdout_accuracy double").write.mode(
        "overwrite").json(f"{model_path}/metrics")
    return QueryTypeModel(model, labels, accuracy)


def fill_query_type(staged: DataFrame, model: QueryTypeModel) -> DataFrame:
    """Predicted query type for staged rows without one (non-empty text),
    repeats kept."""
    todo = staged.where(F.col("QueryType").isNull()
                        & F.col("QueryText").isNotNull()
                        & (F.col("QueryText") != ""))
    return model.predict(todo).select("QueryText", "Crops", "predicted_type")


def forecast_volume(staged: DataFrame, horizon: int = 3) -> DataFrame:
    """Next months' tickets per district: a least-squares trend over the
    district's monthly counts (missing months count 0) plus the average
    residual of the calendar month, floored at zero.  Every forecast starts
    after the last month of the data, and months in which a district fell
    silent count as 0.  Tickets without a district are forecast as one more.

    All fitting is grouped aggregation, so districts are fitted in
    parallel and each district's history is reduced to a few sums.
    """
    d = F.col("convertedDate")
    dated = staged.where(d.isNotNull()).select(
        "DistrictName", month_index(F.year(d), F.month(d)).alias("t"))
    counts = (dated.groupBy("DistrictName", "t")
              .agg(F.count(F.lit(1)).alias("c")))
    last = dated.agg(F.max("t")).scalar()
    # A row with no tickets for every month keeps silent months in the series
    # and, unlike a join, districts without a name.
    months = (counts.groupBy("DistrictName").agg(F.min("t").alias("t0"))
              .select("DistrictName",
                      F.explode(F.sequence(F.col("t0"), last)).alias("t"),
                      F.lit(0).cast("long").alias("c")))
    series = (counts.unionByName(months).groupBy("DistrictName", "t")
              .agg(F.sum("c").cast("double").alias("c"))
              .withColumn("t1", last))
    fit = (series.groupBy("DistrictName")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"),
                F.sum("c").alias("sc"), F.sum(F.col("t") * F.col("c"))
                .alias("stc"), F.sum(F.col("t") * F.col("t")).alias("stt"),
                F.max("t1").alias("t1")))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("n") * F.col("stc")
                              - F.col("st") * F.col("sc")) / den).otherwise(0.0)
    fit = fit.withColumn("b", slope).withColumn(
        "a", (F.col("sc") - F.col("b") * F.col("st")) / F.col("n"))
    line = fit.select(F.col("DistrictName").alias("_name"), "a", "b")
    resid = (series.join(line, F.col("DistrictName").eqNullSafe(
                 F.col("_name")))
             .withColumn("moy", F.col("t") % 12)
             .groupBy("DistrictName", "moy")
             .agg(F.avg(F.col("c") - F.col("a") - F.col("b") * F.col("t"))
                  .alias("season"))
             .withColumnsRenamed({"DistrictName": "_name", "moy": "_moy"}))
    ahead = fit.select("DistrictName", "a", "b", "n",
                       F.explode(F.sequence(F.col("t1") + 1,
                                            F.col("t1") + horizon))
                       .alias("t"))
    out = (ahead.withColumn("moy", F.col("t") % 12)
           .join(resid, F.col("DistrictName").eqNullSafe(F.col("_name"))
                 & (F.col("moy") == F.col("_moy")), "left"))
    value = (F.col("a") + F.col("b") * F.col("t")
             + F.coalesce("season", F.lit(0.0)))
    return out.select(
        "DistrictName", (F.floor(F.col("t") / 12)).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"),
        F.greatest(value, F.lit(0.0)).alias("forecast_tickets"),
        F.col("n").alias("history_months"))


def backtest_volume(staged: DataFrame, horizon: int = 3) -> DataFrame:
    """Held-out check of :func:`forecast_volume`: per district, fit on all
    months but the last ``horizon`` and compare the forecast for those
    months with their actual counts (0 for months without tickets).
    Returns DistrictName, months, mae (mean absolute error) and the mean
    actual count, so the error can be read relative to volume."""
    d = F.col("convertedDate")
    dated = staged.where(d.isNotNull()).withColumn(
        "_t", month_index(F.year(d), F.month(d)))
    keyed = dated.withColumn("_last", dated.agg(F.max("_t")).scalar())
    history = keyed.where(F.col("_t") <= F.col("_last") - horizon)
    forecast = forecast_volume(history.drop("_t", "_last"), horizon).select(
        "DistrictName", (F.col("year") * 12 + F.col("month") - 1).alias("_t"),
        "forecast_tickets")
    actual = (keyed.where(F.col("_t") > F.col("_last") - horizon)
              .groupBy("DistrictName", "_t")
              .agg(F.count(F.lit(1)).alias("_n")))
    both = forecast.join(actual, ["DistrictName", "_t"], "left").withColumn(
        "_n", F.coalesce("_n", F.lit(0)))
    return (both.groupBy("DistrictName")
            .agg(F.count(F.lit(1)).alias("months"),
                 F.avg(F.abs(F.col("forecast_tickets") - F.col("_n")))
                 .alias("mae"),
                 F.avg("_n").alias("mean_actual")))

