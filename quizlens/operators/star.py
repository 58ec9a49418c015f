"""Responses as a star schema: participants, tests, questions, and a table that refers to them by key.

A key is a hash of the value it stands for.  So responses get their keys without looking
anything up, and a rerun gives the same keys.  Two values with one hash would fail the check.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.operators.lookup import look_up

MEASURES = ("is_correct", "likert_score", "points", "total_points", "answer_time_sec")


class Star(NamedTuple):
    participants: DataFrame
    tests: DataFrame
    questions: DataFrame
    responses: DataFrame


#: Each table's key and the response columns that make it up.
KEYS = {"participant_key": ("player",), "test_key": ("session", "timepoint"), "question_key": ("question",)}


def _key(name: str) -> Column:
    """A key for the values of some columns, null being a value of its own."""
    columns = KEYS[name]
    return F.xxhash64(*[c for column in columns for c in (F.col(column), F.col(column).isNull())]).alias(name)


def latest_details(r: DataFrame, details: tuple[str, ...] = ("role", "team", "experience")) -> DataFrame:
    """Each player's details, each from the latest row on which it is filled; none for null players.

    The latest row has the greatest export time, then file name, then row number.  A player's
    rows of one file mostly say the same, so they are first reduced to the last of them.
    """
    age = F.struct("exported_at", "file_name", "row_no")
    last = r.groupBy("player", "exported_at", "file_name", *details).agg(F.max("row_no").alias("row_no"))
    return last.groupBy("player").agg(*[
        F.when(F.col("player").isNotNull(), F.max_by(c, F.when(F.col(c).isNotNull(), age))).alias(c) for c in details])


def _distinct(r: DataFrame, *columns: str) -> DataFrame:
    """Distinct values of ``columns``, for an aggregate that has to sort its rows.

    Spark sorts rows to find the least of strings.  It would drop a plain ``distinct`` before
    that and sort all responses, but it keeps one whose counts are looked at.
    """
    return r.groupBy(*columns).agg(F.count("*").alias("_rows")).where("_rows > 0").drop("_rows")


def star_schema(r: DataFrame) -> Star:
    """The four tables of the typed responses ``r``; every response is kept."""
    return Star(
        latest_details(r).select(_key("participant_key"), "player", "role", "team", "experience"),
        _distinct(r, "session", "timepoint", "session_name")
        .groupBy("session", "timepoint").agg(F.min("session_name").alias("session_name"))
        .select(_key("test_key"), "session", "session_name", "timepoint"),
        _distinct(r, "question", "topic").groupBy("question").agg(F.min("topic").alias("topic")).select(_key("question_key"), "question", "topic"),
        r.select(*map(_key, KEYS), "file_name", "row_no", *MEASURES))


def check_keys(star: Star) -> None:
    """Fail unless every key of a response finds exactly one row.

    Keys are reduced to distinct ones before they meet, so common ones cost nothing more.
    """
    for name, table in zip(KEYS, star[:3], strict=True):
        known = table.groupBy(name).agg(F.count("*").alias("rows"))
        used = star.responses.select(name).distinct().withColumn("used", F.lit(True))
        wrong = known.join(used, name, "full").where("rows IS NULL OR rows > 1 OR " + name + " IS NULL")
        bad = [row[name] for row in wrong.limit(5).collect()]
        if bad:
            raise ValueError(f"{name} finds no row or several for {bad}")


def joined_star(star: Star) -> DataFrame:
    """The responses with the columns of the three other tables."""
    rows = star.responses
    for name, table in zip(KEYS, star[:3], strict=True):
        rows = look_up(rows, table, name, growing=name == "participant_key", counted=star.responses)
    return rows.select(*KEYS, "file_name", "row_no", "player", "role", "team", "experience", "session", "session_name",
                       "timepoint", "question", "topic", *MEASURES)
