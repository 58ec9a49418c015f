"""Free text: first comments per attempt, feedback word counts, question catalogue."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens import config
from quizlens.functions.expressions import tokenize
from quizlens.operators.ordering import global_row_number
from quizlens.schema import ATTEMPT_KEYS


def first_value(col: str):
    """Aggregate: the column's value on the first row (file_name, row_no) where it is set."""
    c = F.col(col)
    first = F.min(F.when(c.isNotNull(), F.struct(F.col("file_name").alias("f"),
                                                 F.col("row_no").alias("r"),
                                                 c.alias("v"))))
    return first.getField("v")


def first_text(r: DataFrame,
               cols: Iterable[str] = ("intended_application", "feedback")) -> DataFrame:
    """Per attempt, the first non-null value of each free-text column in row order."""
    attempts = r.filter(F.col("player").isNotNull()).select(*ATTEMPT_KEYS).distinct()
    return with_first_text(attempts, r, cols)


def with_first_text(attempts: DataFrame, r: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Add each attempt's first texts; only the few responses that hold text are sorted for it."""
    cols = list(cols)
    holds = F.coalesce(*[F.col(c) for c in cols]).isNotNull()
    keys = [F.col(k).alias(f"_{k}") for k in ATTEMPT_KEYS]
    texts = (r.filter(F.col("player").isNotNull() & holds).groupBy(*keys)
             .agg(*[first_value(c).alias(c) for c in cols]))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ATTEMPT_KEYS])
    return attempts.join(texts, same, "left").drop(*[f"_{k}" for k in ATTEMPT_KEYS])


def feedback_words(r: DataFrame, col: str = "feedback",
                   stop_words: Iterable[str] = config.STOP_WORDS) -> DataFrame:
    """Per response with feedback: its lower-cased words, punctuation and stop words removed."""
    return (r.filter(F.col(col).isNotNull())
            .select("file_name", "row_no", tokenize(col, stop_words).alias("words")))


def feedback_tokens(r: DataFrame, col: str = "feedback",
                    stop_words: Iterable[str] = config.STOP_WORDS) -> DataFrame:
    """One row per word occurrence in the feedback comments."""
    return (r.filter(F.col(col).isNotNull())
            .select(F.explode(tokenize(col, stop_words)).alias("word")))


def word_frequency(r: DataFrame, col: str = "feedback",
                   stop_words: Iterable[str] = config.STOP_WORDS) -> DataFrame:
    """Occurrences of every word across all comments (map-side combined)."""
    return (feedback_tokens(r, col, stop_words).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def top_words(freq: DataFrame, n: int = config.TOP_WORDS_N) -> DataFrame:
    """The n most frequent words, ties by word; a top-k, not a full sort."""
    top = freq.orderBy(F.desc("count"), "word").limit(n)
    w = Window.orderBy(F.desc("count"), "word")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def approx_top_words(r: DataFrame, n: int = config.TOP_WORDS_N, counters: int = 10_000,
                     col: str = "feedback") -> DataFrame:
    """Estimate of the n most frequent words with bounded memory.

    Every task keeps a frequent-items sketch that tracks about ``counters`` words, and only the
    sketches are merged.  An estimate is off by at most 3.5 N / counters for N tokens, whatever
    the size of the vocabulary; no comment or an empty table gives no rows.
    """
    top = feedback_tokens(r, col).agg(F.expr(f"approx_top_k(word, {int(n)}, {int(counters)})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("count_estimate")))


def distinct_questions(r: DataFrame) -> DataFrame:
    """Distinct non-null question texts, compared exactly."""
    return r.select("question").filter(F.col("question").isNotNull()).distinct()


def question_catalog(questions: DataFrame) -> DataFrame:
    """Questions numbered from 1 in case-insensitive order, ties by exact text."""
    numbered = global_row_number(questions, [F.lower("question"), F.col("question")], "n")
    return numbered.select("n", "question")


def question_lines(catalog: DataFrame) -> DataFrame:
    """Catalog rows with their 'NNN: question' line."""
    return catalog.withColumn("line", F.format_string("%03d: %s", F.col("n"), F.col("question")))
