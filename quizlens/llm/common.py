"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.sinks.storage import new_run_folder

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"
#: A word: a longest run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
#: Words in a shingle.
SHINGLE_WORDS = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def whole(text: Column) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.filter(F.split(whole(text), SPACE), lambda w: w != "")


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """64-bit hashes of the runs of ``width`` words, repeats included.

    A text with fewer words has one shingle, its whole word sequence; a text without words
    has none.
    """
    def runs(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - width)
        return (F.when(F.size(h) >= width,
                       F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)])))
                .when(F.size(h) > 0,
                      F.array(F.aggregate(h, F.lit(0).cast("long"), lambda a, x: F.xxhash64(a, x))))
                .otherwise(F.array().cast("array<bigint>")))

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), runs)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table into the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation and Spark
    knows the table's real size when it plans a join.
    """
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
