"""Render logged conversations as training text, once each.

Chat logs often hold a conversation as a series of cumulative snapshots: every new turn logs
the whole conversation again.  Only the longest form of each is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlens.llm.common import whole


def _turn_hashes(turns: DataFrame) -> DataFrame:
    """Conversation, turn number and two hashes of role and text; no text is shuffled."""
    role, text = F.col("role"), F.col("text")
    said = [F.coalesce(role, F.lit("")), role.isNull(), whole(text)]
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn: a 128-bit hash of the turns so far, and whether it is the last.

    The hash of a prefix is the exclusive or of the hashes of its numbered turns, which a
    running window extends turn by turn.  A turn row delivered twice counts once.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    same = [F.col(c).eqNullSafe(F.lag(c).over(ordered)) for c in ("turn", "a", "b")]
    first = F.row_number().over(ordered) == 1
    numbered = (_turn_hashes(turns)
                .withColumn("new", first | ~(same[0] & same[1] & same[2])).where("new")
                .withColumn("position", F.row_number().over(ordered)))
    return numbered.select(
        "conv_id", "position",
        F.bit_xor(F.xxhash64("position", "a", "b")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("h1"),
        F.bit_xor(F.xxhash64("position", "b", "a")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("h2"),
        F.lead("position").over(ordered).isNull().alias("is_last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: ``conv_id``, ``n_turns`` and ``n_logged``.

    Of equal conversations the smallest id stays; ``n_logged`` counts them.
    """
    prefixes = prefix_hashes(turns)
    whole_ones = (prefixes.where("is_last").groupBy("h1", "h2", "position")
                  .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged")))
    inner = prefixes.where("NOT is_last").select("h1", "h2", "position").distinct()
    return (whole_ones.join(inner, ["h1", "h2", "position"], "left_anti")
            .select("conv_id", F.col("position").alias("n_turns"), "n_logged"))


def _rendered(role: Column, text: Column) -> Column:
    """One turn between control marks; a mark typed inside a text is broken by a space."""
    inert = F.replace(whole(text), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), inert, F.lit("\n<|end|>"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text per maximal conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Returns ``conv_id``, ``n_turns``, ``n_logged`` and ``text``, the turns in order, ties by
    role and text.  Turns without a conversation id belong to no conversation and are left
    out; a null role reads "unknown", a null text is empty, a null turn number comes first.
    """
    kept = maximal_conversations(turns)
    said = F.struct("turn", F.col("role"), F.col("text"))
    return (turns.select("conv_id", "turn", "role", "text")
            .join(kept, "conv_id")
            .groupBy("conv_id", "n_turns", "n_logged")
            .agg(F.array_sort(F.collect_set(said)).alias("turns"))
            .select("conv_id", F.col("n_turns").cast("long"), "n_logged",
                    F.array_join(F.transform("turns", lambda t: _rendered(t["role"], t["text"])), "\n").alias("text")))
