"""How sure a session's score gain is, given who happened to attend."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Draws of participants per session.
DRAWS = 2000
#: Participants of a session that one task draws from; larger sessions are dealt into blocks.
BLOCK = 10_000
#: Share of the draws between the two ends.
CONFIDENCE = 0.95


def _picks(session: str, sizes: np.ndarray, draws: int) -> np.ndarray:
    """How many participants each draw takes from each block; the same in every task."""
    rng = np.random.default_rng(zlib.crc32(session.encode()))
    return rng.multinomial(int(sizes.sum()), sizes / sizes.sum(), draws)


def draw_sums(frame: pd.DataFrame, sizes: np.ndarray, draws: int = DRAWS) -> pd.DataFrame:
    """Sums and counts of both scores over every draw's picks from one of a session's blocks, whose ``sizes`` are known."""
    frame = frame.sort_values(["player"], kind="stable")
    session, block = frame["session"].iloc[0], int(frame["block"].iloc[0])
    picks = _picks(session, sizes, draws)[:, block]
    rng = np.random.default_rng([zlib.crc32(session.encode()), block])
    scores = frame[["final_score_pre", "final_score_post"]].to_numpy(float)
    values = np.column_stack([np.nan_to_num(scores), ~np.isnan(scores)])
    sums = np.array([values[rng.integers(0, len(values), n)].sum(axis=0) for n in picks])
    return pd.DataFrame({"session": session, "draw": np.arange(draws), **dict(zip(("pre", "post", "n_pre", "n_post"), sums.T))})


def gain_intervals(wide: DataFrame, draws: int = DRAWS, confidence: float = CONFIDENCE) -> DataFrame:
    """``low`` and ``high`` around the score gain of each session.

    ``wide`` is the summary with one row per participant.  As many participants as a session
    has are drawn from it again and again, with replacement and with both their scores; the
    middle of the gains found is the interval.  A draw takes a random number from each block
    of a large session, so that no task holds a whole one and the result is that of drawing
    from all at once.  Seeds come from the session, so reruns agree.
    """
    keep = wide.select("session", "player", "final_score_pre", "final_score_post")
    blocks = keep.groupBy("session").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (keep.join(F.broadcast(blocks), "session")  # one row per session
             .withColumn("block", F.pmod(F.xxhash64("player"), F.col("blocks")).cast("int")))
    # The driver holds one number for each block of participants.
    held = dealt.groupBy("session", "blocks", "block").agg(F.count("*").alias("n")).toPandas()
    sizes = {session: np.bincount(own["block"], own["n"], own["blocks"].iloc[0]) for session, own in held.groupby("session")}
    sums = (dealt.groupBy("session", "block")
            .applyInPandas(lambda frame: draw_sums(frame, sizes[frame["session"].iloc[0]], draws),
                           "session string, draw int, pre double, post double, n_pre double, n_post double")
            .groupBy("session", "draw").agg(*[F.sum(c).alias(c) for c in ("pre", "post", "n_pre", "n_post")]))
    gain = F.when((F.col("n_pre") > 0) & (F.col("n_post") > 0), F.col("post") / F.col("n_post") - F.col("pre") / F.col("n_pre"))
    sorted_gains = sums.groupBy("session").agg(F.sort_array(F.collect_list(gain)).alias("gains"))  # as many as there are draws
    beyond = F.floor(F.size("gains") * F.lit((1 - confidence) / 2)).cast("int")
    return sorted_gains.select("session", F.get("gains", beyond).alias("low"), F.get("gains", F.size("gains") - 1 - beyond).alias("high"))
