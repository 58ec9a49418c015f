"""Whether the survey items averaged into a construct measure the same thing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens import config
from quizlens.functions.expressions import keyword_match

TEST = ["construct", "timepoint"]


def construct_items(h: DataFrame, constructs: Sequence[tuple[str, Sequence[str]]] = config.PARTICIPANT_CONSTRUCTS) -> DataFrame:
    """``construct`` and ``question`` of every item: it matches the construct and mostly gets ratings."""
    names = F.array_compact(F.array(*[F.when(keyword_match("question", words), F.lit(name)) for name, words in constructs]))
    rated = h.where(F.col("question").isNotNull()).groupBy("question").agg(F.count("*").alias("rows"), F.count("likert_score").alias("rated"))
    return rated.where("2 * rated > rows").select(F.explode(names).alias("construct"), "question")


def construct_reliability(h: DataFrame, items: DataFrame) -> DataFrame:
    """Cronbach's alpha of every construct before and after training.

    ``h`` holds cleaned responses, ``items`` comes from :func:`construct_items`.  Variances
    and covariances use every attempt that rates the item, or both items, so an attempt may
    skip some.  Items rated in fewer than two attempts don't count.
    """
    rated = h.where("player IS NOT NULL AND question IS NOT NULL AND likert_score IS NOT NULL")
    scores = (rated.groupBy("player", "session", "timepoint", "question").agg(F.avg("likert_score").alias("score"))
              .join(items, "question"))
    attempts = scores.groupBy("player", "session", *TEST).agg(F.collect_list(F.struct("question", "score")).alias("own"))
    variances = (scores.groupBy(*TEST, "question").agg(F.count("*").alias("n"), F.var_samp("score").alias("variance")).where("n > 1"))
    alone = variances.groupBy(*TEST).agg(F.count("*").alias("items"), F.avg("variance").alias("v"), F.collect_list("question").alias("known"))
    # One attempt rates a few items of a construct, so its pairs are few.
    pairs = (attempts.select(*TEST, "own", F.explode("own").alias("x")).select(*TEST, "x", F.explode("own").alias("y"))
             .where("x.question < y.question").groupBy(*TEST, F.col("x.question").alias("one"), F.col("y.question").alias("other"))
             .agg(F.count("*").alias("n"), F.covar_samp("x.score", "y.score").alias("covariance")).where("n > 1"))
    together = pairs.groupBy(*TEST).agg(F.avg("covariance").alias("c"))
    rating = (attempts.join(alone.select(*TEST, "known"), TEST)
              .where(F.arrays_overlap("own.question", "known")).groupBy(*TEST).agg(F.count("*").alias("attempts")))
    k, c = F.col("items"), F.col("c")
    return (alone.join(rating, TEST).join(together, TEST, "left")
            .select(*TEST, "items", "attempts", F.when(k > 1, F.try_divide(k * c, F.col("v") + (k - 1) * c)).alias("alpha")))
