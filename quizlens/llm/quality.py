"""Quality verdicts on documents: fixed rules, then robust multivariate outliers.

Documents that pass the fixed rules are compared with others of their language and source.
The minimum-covariance-determinant estimate of a group is the mean and covariance of the
three quarters of its documents that lie closest together, so junk can't shift it.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from quizlens.llm.common import WORD, stored

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Part of the words that may lie in repeated three-word windows, in percent.
MOST_REPEATED = 50
#: Part of a group that the estimate rests on.
CORE = 0.75
#: What the core's covariance is multiplied by to match the whole of a normal distribution in four dimensions.
CONSISTENCY = 1.485
#: Concentration steps; each takes the documents nearest to the last estimate.
STEPS = 4
#: Least spread of each statistic, so groups without any variation don't reject the first exception.
SPREADS = (0.15, 0.04, 0.15, 0.10)
#: Greatest squared Mahalanobis distance kept; a normal distribution exceeds it once in three million times.
FARTHEST = 36.0

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_WORD = regex.compile(WORD)


def text_counts(text: str) -> tuple[int, ...]:
    """Words, their code points, symbols, lines with a word, such lines seen before, repeated words."""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, reached = Counter(windows), 0
        for start, window in enumerate(windows):
            if times[window] > 1:
                repeated += start + 3 - max(start, reached)
                reached = start + 3
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated)


@F.arrow_udf(StructType([StructField(name, LongType()) for name in _COUNTS]))
def _counts(texts: pa.Array) -> pa.Array:
    rows = np.array([text_counts(t.as_py() or "") for t in texts], dtype=np.int64).reshape(-1, len(_COUNTS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=list(_COUNTS))


@F.pandas_udf(ArrayType(DoubleType()))
def _precision(products: pd.Series) -> pd.Series:
    """The flattened inverse of each flattened covariance matrix, widened by the least spreads."""
    n, least = len(SPREADS), np.diag(np.square(SPREADS))
    return products.map(lambda p: np.linalg.inv(CONSISTENCY * np.reshape(p, (n, n)) + least).ravel())


def _vector() -> list[Column]:
    """Word length and the shares of symbols, repeated lines and repeated words, on steadier scales."""
    return [F.log(F.col("word_chars") / F.col("n_words")), F.sqrt(F.col("n_symbols") / F.col("word_chars")),
            F.col("n_dup_lines") / F.col("n_lines"), F.col("n_repeat_words") / F.col("n_words")]


def _beside(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each row with what is known of its group; null languages and sources are groups too."""
    named = groups.withColumnRenamed("language", "g1").withColumnRenamed("origin", "g2")
    return rows.join(named, F.col("language").eqNullSafe(F.col("g1")) & F.col("origin").eqNullSafe(F.col("g2"))).drop("g1", "g2")


def _distance() -> Column:
    """Squared Mahalanobis distance of ``v`` from ``centre``."""
    n = range(len(SPREADS))
    off = [F.get("v", F.lit(i)) - F.get("centre", F.lit(i)) for i in n]
    return sum((off[i] * off[j] * F.get("precision", F.lit(i * len(n) + j)) for i in n for j in n), F.lit(0.0))


def fit_groups(rows: DataFrame) -> DataFrame:
    """``centre`` and ``precision`` for each ``language`` and ``origin`` of ``rows`` with vectors ``v``.

    Starts from the medians and the least spreads, then repeats: take the nearest part of
    every group, compute its mean and covariance.  Every step covers all rows with grouped
    sums and a quantile sketch; only one row per group is kept between steps.
    """
    n = range(len(SPREADS))
    keys = ("language", "origin")
    plain = np.diag(1 / np.square(SPREADS)).ravel().tolist()
    groups = stored(rows.groupBy(*keys).agg(F.array(*[F.percentile_approx(F.get("v", F.lit(i)), 0.5) for i in n]).alias("centre"))
                    .withColumn("precision", F.array(*map(F.lit, plain))), "quality-groups")
    for _ in range(STEPS):
        near = _beside(rows, groups).withColumn("distance", _distance())
        limits = stored(near.groupBy(*keys).agg(F.percentile_approx("distance", CORE).alias("limit")), "quality-limits")
        core = _beside(near, limits).where("distance <= limit")
        v = [F.get("v", F.lit(i)) for i in n]
        sums = core.groupBy(*keys).agg(F.array(*[F.avg(x) for x in v]).alias("centre"),
                                       F.array(*[F.covar_pop(x, y) for x in v for y in v]).alias("products"))
        groups = stored(sums.select(*keys, "centre", _precision("products").alias("precision")), "quality-groups")
    return groups


def judge_quality(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Counts and verdict of every document.

    Returns ``id``, the counts of :func:`text_counts`, ``base_failed`` (too few words or too
    many repeated ones), ``distance`` from the group's centre (null if ``base_failed``) and
    ``kept``.  A null text has no words and fails.  Repeated rows are judged alike.
    """
    rows = stored(docs.select(F.col(id_column).alias("id"), F.col(language_column).alias("language"),
                              F.col(source_column).alias("origin"), _counts(text_column).alias("c"))
                  .select("id", "language", "origin", "c.*"), "quality-counts")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = rows.withColumn("base_failed", failed)
    passed = judged.where("NOT base_failed").withColumn("v", F.array(*_vector()))
    near = _beside(passed, fit_groups(passed)).withColumn("distance", _distance())
    columns = ["id", *_COUNTS, "base_failed"]
    return (near.select(*columns, "distance", (F.col("distance") <= FARTHEST).alias("kept"))
            .unionByName(judged.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"),
                                                            F.lit(False).alias("kept"))))
