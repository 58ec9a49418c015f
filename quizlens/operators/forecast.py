"""Forecast the score after training from the test before it.

A linear model is fitted on participants who took both tests.  It sees only what the test
before training shows, so it also serves those whose second test is still to come.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens import config

#: Share of the participants with both scores that the model isn't fitted on.
HELD_OUT = 0.2
NUMBERS = ("final_score", "pct_correct", "total_questions", "avg_answer_time_sec")


def _usable(value: Column) -> Column:
    """The number, or null if it is so large that it can only be an error."""
    return F.when(F.abs(value) < 1e9, value.cast("double"))


def forecast_rows(attempts: DataFrame) -> DataFrame:
    """One row per participant and session with a score before training: its numbers, and the score after if known.

    ``fold`` deals players, not rows, into held-out and fitting ones.
    """
    pre = attempts.where("timepoint = 'pre' AND final_score IS NOT NULL").select(
        "player", "session", F.col("final_score").alias("final_score_pre"), *[_usable(F.col(c)).alias(c) for c in NUMBERS])
    post = attempts.where("timepoint = 'post'").select("player", "session", _usable(F.col("final_score")).alias("label"))
    return (pre.join(post, ["player", "session"], "left")
            .select("*", *[F.col(c).isNull().cast("double").alias(f"no_{c}") for c in NUMBERS])
            .fillna(0.0, list(NUMBERS)).withColumn("fold", F.xxhash64("player")))


def mark_held_out(rows: DataFrame, share: float = HELD_OUT) -> DataFrame:
    """Add ``held_out``: true for about ``share`` of the rows with a score after training, never for all of them."""
    known = rows.where("label IS NOT NULL").agg(F.percentile_approx("fold", share, 10_000).alias("_cut"), F.max("fold").alias("_last"))
    held = F.col("label").isNotNull() & (F.col("fold") <= F.col("_cut")) & (F.col("fold") < F.col("_last"))
    return (rows.join(F.broadcast(known), how="cross").withColumn("held_out", F.coalesce(held, F.lit(False)))
            .drop("_cut", "_last", "fold"))


def fit_forecast(rows: DataFrame) -> PipelineModel:
    """A linear model of the score after training, from sums over the fitting rows.

    Sessions differ in difficulty, so each has a level of its own; unseen ones share one.
    """
    fitting = rows.where("label IS NOT NULL AND NOT held_out")
    if fitting.isEmpty():
        raise ValueError("no participant has a score both before and after training, so there is nothing to learn from")
    steps = [StringIndexer(inputCol="session", outputCol="session_index", handleInvalid="keep", stringOrderType="alphabetAsc"),
             OneHotEncoder(inputCol="session_index", outputCol="session_level"),
             VectorAssembler(inputCols=["session_level", *NUMBERS, *[f"no_{c}" for c in NUMBERS]], outputCol="features"),
             LinearRegression(solver="normal", regParam=1.0, predictionCol="forecast")]
    return Pipeline(stages=steps).fit(fitting)


def forecast_scores(model: PipelineModel, rows: DataFrame, target: float = config.TARGET_SCORE) -> DataFrame:
    """The expected score after training of every row, and whether it misses the target."""
    return (model.transform(rows).withColumn("expected_score", F.round("forecast", 2))
            .select("player", "session", "final_score_pre", "expected_score",
                    (F.col("expected_score") < float(target)).alias("at_risk"), "held_out", "label"))


def forecast_errors(scores: DataFrame) -> DataFrame:
    """One row: mean absolute error on held-out rows, of the forecast and of the fitting rows' mean."""
    mean = scores.where("NOT held_out").agg(F.avg("label").alias("mean"))
    return (scores.where("held_out").join(F.broadcast(mean), how="cross")
            .agg(F.count("*").alias("held_out"), F.avg(F.abs(F.col("expected_score") - F.col("label"))).alias("forecast_error"),
                 F.avg(F.abs(F.col("mean") - F.col("label"))).alias("mean_error")))
