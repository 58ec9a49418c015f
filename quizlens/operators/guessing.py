"""Answers that came too fast to be considered.

The answer times of a question are a mix of two groups: fast answers, often guesses, and
slow ones.  Each group has its own typical time and its own share of right answers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.operators.lookup import look_up

#: Questions with fewer timed answers aren't fitted.
LEAST_ANSWERS = 100
#: Times whose logarithms differ by less than this are fitted as one.
STEP = 0.004
LEAST_SPREAD = 0.1
#: Shares of the fastest answers that fits start from.
STARTS = (0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.97, 0.99)
MODEL = ("share_fast", "seconds_fast", "seconds_slow", "spread", "correct_fast", "correct_slow")


def timed_answers(h: DataFrame) -> DataFrame:
    """The quiz answers of ``h`` with a usable time."""
    return h.where("is_correct IS NOT NULL AND question IS NOT NULL AND answer_time_sec > 0 AND answer_time_sec < double('Infinity')")


def time_counts(answers: DataFrame) -> DataFrame:
    """Answers per question, small step of log time and correctness, with their mean log time.

    A question has a limited number of steps however many answers it gets.
    """
    log_time = F.log("answer_time_sec")
    return (answers.groupBy("question", F.floor(log_time / STEP).alias("step"), "is_correct")
            .agg(F.count("*").alias("n"), F.avg(log_time).alias("x")))


def _fit(x: np.ndarray, right: np.ndarray, n: np.ndarray, fast: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expectation maximisation from several starts at once.

    ``fast`` has a row per start: each answer's probability of being fast.  Returns these
    after the last round, the mean log likelihood and the parameters of each start.
    """
    total, last = n.sum(), np.full(len(fast), -np.inf)
    for _ in range(rounds):
        share = np.clip(fast @ n / total, 1e-12, 1 - 1e-12)
        weights = np.stack([fast, 1 - fast]) * n
        sums = np.maximum(weights.sum(axis=2), 1e-12)
        means, hits = weights @ x / sums, np.clip(weights @ right / sums, 1e-9, 1 - 1e-9)
        away = (x - means[..., None]) ** 2
        spread = np.maximum(np.sqrt((weights * away).sum(axis=(0, 2)) / total), LEAST_SPREAD)
        logs = (np.log(np.stack([share, 1 - share]))[..., None] - away / (2 * spread[:, None] ** 2)
                + np.where(right, np.log(hits)[..., None], np.log1p(-hits)[..., None]))
        top = np.logaddexp(*logs)
        fast = np.exp(logs[0] - top)
        fit = top @ n / total - np.log(spread) - 0.5 * np.log(2 * np.pi)
        if (fit - last < 1e-9).all():
            break
        last = fit
    return fast, fit, np.column_stack([share, *means, spread, *hits])


def fit_question(frame: pd.DataFrame) -> pd.DataFrame:
    """The best mix of fast and slow answers for one question's :func:`time_counts`."""
    frame = frame.sort_values(["x", "is_correct"], ignore_index=True)
    x, right, n = frame["x"].to_numpy(), frame["is_correct"].to_numpy(bool), frame["n"].to_numpy(float)
    place = (n.cumsum() - n / 2) / n.sum()
    starts = np.array([place < s for s in STARTS] + [right, (place < 0.5) == right], float) * 0.98 + 0.01
    fast, fit, _ = _fit(x, right, n, starts, 60)
    _, fit, found = _fit(x, right, n, fast[np.argsort(-fit)[:4]], 3000)
    share, low, high, spread, hit_low, hit_high = found[fit.argmax()]
    if low > high:
        share, low, high, hit_low, hit_high = 1 - share, high, low, hit_high, hit_low
    return pd.DataFrame([(frame["question"].iloc[0], int(n.sum()), share, np.exp(low), np.exp(high), spread, hit_low, hit_high)],
                        columns=["question", "n", *MODEL])


def rapid_guessing(counts: DataFrame, least: int = LEAST_ANSWERS) -> DataFrame:
    """Per question with at least ``least`` timed answers: how many are fast, and how fast and slow ones do.

    ``share_fast`` of the answers take about ``seconds_fast`` and are right with chance
    ``correct_fast``; likewise the slow ones.  ``spread`` is the deviation of log times in both.
    """
    enough = counts.groupBy("question").agg(F.sum("n").alias("all")).where(F.col("all") >= least).select("question")
    return (counts.join(enough, "question").groupBy("question")
            .applyInPandas(fit_question, "question string, n long, " + ", ".join(f"{c} double" for c in MODEL)))


def fast_chances(answers: DataFrame, fitted: DataFrame) -> DataFrame:
    """Each timed answer with its probability of being fast; null for questions without a fit."""
    def log_chance(share, seconds, correct):
        hit = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.when(F.col("is_correct"), correct).otherwise(1 - correct)))
        away = (F.log("answer_time_sec") - F.log(seconds)) / F.col("spread")
        return F.log(F.greatest(share, F.lit(1e-12))) + F.log(hit) - away * away / 2

    rows = look_up(answers.select("file_name", "row_no", "player", "question", "answer_time_sec", "is_correct"), fitted.drop("n"), "question")
    slower = log_chance(1 - F.col("share_fast"), F.col("seconds_slow"), F.col("correct_slow")) - log_chance(
        F.col("share_fast"), F.col("seconds_fast"), F.col("correct_fast"))
    return rows.select("file_name", "row_no", "player", "question", (1 / (1 + F.exp(slower))).alias("fast"))
