"""Participants of one sitting who share more wrong answers than chance explains."""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pairs are reported whose agreement is at most this likely by chance.
MOST_LIKELY = 0.001


def wrong_answers(h: DataFrame, save: Callable[[DataFrame, str], DataFrame] = lambda df, name: df.checkpoint()) -> DataFrame:
    """One row per sitting, player and question on which all the player's rows give the same wrong answer.

    ``question`` and ``answer`` are numbers, so that later steps move no texts; the table saved
    as ``choices`` has the texts.  ``alike`` is the chance that two wrong answers to the question
    agree, over all sittings.  ``save(df, name)`` stores a table and returns it read back.
    """
    # A right or blank answer has no text here.  One such row is enough to leave the player's question out.
    answers = (h.where("is_correct IS NOT NULL AND player IS NOT NULL AND question IS NOT NULL")
               .select("file_name", "player", "question", F.when(~F.col("is_correct"), F.col("answer")).alias("answer")))
    choices = save(answers.select(F.col("question").alias("question_text"), F.col("answer").alias("answer_text")).distinct()
                   .withColumn("choice", F.monotonically_increasing_id())
                   .withColumn("number", F.min("choice").over(Window.partitionBy("question_text"))), "choices")
    numbered = (answers.join(choices, (F.col("question") == F.col("question_text")) & F.col("answer").eqNullSafe(F.col("answer_text")))
                .select("file_name", "player", F.col("number").alias("question"), F.when(F.col("answer").isNull(), -1).otherwise(F.col("choice")).alias("answer")))
    wrong = save(numbered.groupBy("file_name", "player", "question").agg(F.min("answer").alias("answer"), F.max("answer").alias("last"))
                 .where("answer = last AND answer >= 0").drop("last"), "same_answers")
    counts = wrong.groupBy("question", "answer").agg(F.count("*").cast("double").alias("n"))
    alike = counts.groupBy("question").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n") / F.sum("n")).alias("alike"))
    return wrong.join(save(alike, "alike"), "question")


def _at_least(chances: Column, least: Column) -> Column:
    """Chance of at least ``least`` successes among independent trials with the given chances."""
    def add(known: Column, p: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(known)), lambda k: F.coalesce(F.get(known, k), F.lit(0.0)) * (1 - p)
                           + F.when(k > 0, F.get(known, k - 1)).otherwise(F.lit(0.0)) * p)

    spread = F.aggregate(chances, F.array(F.lit(1.0)), add)
    return F.aggregate(F.slice(spread, least + 1, F.size(spread)), F.lit(0.0), lambda a, b: a + b)


def shared_wrong_answers(wrong: DataFrame, most_likely: float = MOST_LIKELY) -> DataFrame:
    """Pairs of players of one sitting whose shared wrong answers are at most ``most_likely`` by chance.

    ``wrong`` comes from :func:`wrong_answers`.  Sharing certain answers can't be less likely
    than their chances multiplied.  So each shared answer weighs minus the log of its chance,
    and a pair needs a certain weight.  With everyone's answers in one order, the heaviest
    first, the first shared one of such a pair has at least that weight from it on in both
    lists.  Only players who share such an answer are compared.
    """
    need = -log(most_likely) - 1e-9
    weight = -F.log("alike")
    order = Window.partitionBy("file_name", "player").orderBy(weight, "question")
    lead = (wrong.withColumn("from_here", F.sum(weight).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("from_here") >= need).select("file_name", "player", "question", "answer"))
    other = lead.withColumnRenamed("player", "player_2")
    pairs = (lead.withColumnRenamed("player", "player_1").join(other, ["file_name", "question", "answer"])
             .where("player_1 < player_2").select("file_name", "player_1", "player_2").distinct())
    lists = wrong.groupBy("file_name", "player").agg(F.map_from_entries(F.collect_list(F.struct("question", F.struct("answer", "alike")))).alias("own"))
    both = (pairs.join(lists.withColumnsRenamed({"player": "player_1", "own": "one"}), ["file_name", "player_1"])
            .join(lists.withColumnsRenamed({"player": "player_2", "own": "two"}), ["file_name", "player_2"]))
    common = F.array_intersect(F.map_keys("one"), F.map_keys("two"))
    same = F.filter("common", lambda q: F.element_at("one", q)["answer"] == F.element_at("two", q)["answer"])
    return (both.withColumn("common", common).withColumn("shared", F.size(same))
            .withColumn("chance", _at_least(F.transform("common", lambda q: F.element_at("one", q)["alike"]), F.col("shared")))
            .where(F.col("chance") <= most_likely)
            .select("file_name", "player_1", "player_2", F.size("common").cast("bigint").alias("both_wrong"),
                    F.col("shared").cast("bigint").alias("shared"), "chance"))
