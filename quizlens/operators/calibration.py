"""Question difficulties and participant abilities on one scale.

Percent correct depends on who answered.  Here the chance of a right answer rises with the
attempt's ability and falls with the question's difficulty, and both are fitted together, so
questions from different sessions and cohorts can be compared.

Attempts that met the same questions and got equally many right have the same ability,
whichever answers were right.  So attempts are first reduced to such patterns with their
counts.  Every step of the fit is one pass over the patterns that returns a few sums per
question; the driver holds three numbers per question and nothing about attempts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.schema import ATTEMPT_KEYS

#: The reported scale: the centre, and points for one unit of log odds.
CENTRE, UNIT = 500.0, 100.0
#: Largest error of a reported difficulty.
TOLERANCE = 0.05
#: Earlier steps that the search direction takes into account.
MEMORY = 12
MOST_STEPS = 200


def attempt_patterns(r: DataFrame) -> DataFrame:
    """Per attempt, ``items`` (each question's hash and number of answers) and ``right`` answers.

    Counted per attempt and question first, so a nickname shared by many is one short row.
    """
    answers = r.where("is_correct IS NOT NULL AND player IS NOT NULL AND question IS NOT NULL")
    counts = answers.groupBy(*ATTEMPT_KEYS, F.xxhash64("question").alias("item")).agg(
        F.count("*").alias("n"), F.count_if("is_correct").alias("right"))
    return counts.groupBy(*ATTEMPT_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("item", "n"))).alias("items"), F.sum("right").alias("right"))


def question_totals(r: DataFrame) -> DataFrame:
    """``question``, its hash, its answers ``n`` and the ``right`` ones."""
    return (r.where("is_correct IS NOT NULL AND player IS NOT NULL AND question IS NOT NULL").groupBy("question")
            .agg(F.count("*").alias("n"), F.count_if("is_correct").alias("right"))
            .select("question", F.xxhash64("question").alias("item"), "n", "right"))


def solve_abilities(owner: np.ndarray, n: np.ndarray, b: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The best ability of each attempt, given the difficulty ``b`` and count ``n`` of each of its items.

    ``owner`` is the attempt of each item.  Each ability minimises a convex function of its
    own; Newton steps of at most 1 find it.
    """
    t = np.zeros(len(right))
    for _ in range(500):
        p = 1 / (1 + np.exp(b - t[owner]))
        slope = np.bincount(owner, n * p, len(t)) - right + t
        step = np.clip(slope / (np.bincount(owner, n * p * (1 - p), len(t)) + 1), -1, 1)
        t -= step
        if not len(t) or np.abs(step).max() < 1e-11:
            break
    return t


def _flat(frame: pd.DataFrame, items: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Owner, count, place among ``items`` and difficulty of every item of the frame's rows."""
    rows = frame["items"].tolist()
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    place = np.searchsorted(items, np.array([x["item"] for row in rows for x in row], np.int64))
    return owner, np.array([x["n"] for row in rows for x in row], float), place, b[place]


def _pass(patterns: DataFrame, items: np.ndarray, b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """One pass: the patterns' part of the function to minimise, and three sums per question.

    These are the expected right answers, the curvature with abilities held, and a lower
    bound of the curvature when abilities follow.
    """
    known = patterns.sparkSession.sparkContext.broadcast((items, b))

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, difficulties = known.value
        total, cost = np.zeros((3, len(places))), 0.0
        for frame in frames:
            owner, n, place, b = _flat(frame, places, difficulties)
            right, weight = frame["right"].to_numpy(float), frame["attempts"].to_numpy(float)
            t = solve_abilities(owner, n, b, right)
            p = 1 / (1 + np.exp(b - t[owner]))
            held = n * p * (1 - p)
            following = held / (np.bincount(owner, held, len(t)) + 1)[owner]
            cost += weight @ (np.bincount(owner, n * np.logaddexp(0, t[owner] - b), len(t)) - right * t + t * t / 2)
            for row, values in zip(total, (n * p, held, following)):
                row += np.bincount(place, values * weight[owner], len(places))
        used = np.flatnonzero(total[0])
        yield pd.DataFrame({"place": [-1, *used], **{c: [first, *row[used]] for c, first, row in zip("xyz", (cost, 0, 0), total)}})

    found = (patterns.mapInPandas(sums, "place int, x double, y double, z double").groupBy("place")
             .agg(*[F.sum(c).alias(c) for c in "xyz"]).toPandas().set_index("place").reindex(range(-1, len(items)), fill_value=0.0))
    known.unpersist()
    return float(found["x"].iloc[0]), *(found[c].to_numpy()[1:] for c in "xyz")


def fit_difficulties(evaluate: Callable, right: np.ndarray, tolerance: float = TOLERANCE / UNIT) -> np.ndarray:
    """Difficulties that minimise the penalised loss, each within ``tolerance``.

    ``evaluate(b)`` is one pass over the data.  Directions come from the last few gradients
    (limited-memory BFGS), scaled by each question's own curvature.  The curvature has a known
    lower bound, so the gradient bounds the distance to the minimum; the search ends when
    half of this bound's curvature would still do.
    """
    b = np.zeros(len(right))
    history: list[tuple[np.ndarray, np.ndarray]] = []

    def look(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        cost, expected, held, following = evaluate(b)
        return cost + right @ b + b @ b / 2, right - expected + b, held + 1, following + 1

    cost, slope, scale, least = look(b)
    for _ in range(MOST_STEPS):
        # |error of b_i| <= |error|_C / sqrt(c_i) <= |slope|_(1/C) / sqrt(c_i) for a curvature of at least C = diag(c).
        if np.sqrt((slope ** 2 / (least / 2)).sum() / (least / 2).min(initial=np.inf)) <= tolerance:
            return b
        step, used = slope.copy(), []
        for s, y in reversed(history):
            used.append((s @ step) / (s @ y))
            step -= used[-1] * y
        step /= scale
        for (s, y), a in zip(history, reversed(used)):
            step += (a - (y @ step) / (s @ y)) * s
        size = min(1.0, 4 / np.abs(step).max())
        while True:
            new = look(b - size * step)
            if new[0] <= cost - 1e-4 * size * (slope @ step) + 1e-11 * abs(cost):
                break
            size /= 2
        s, y = -size * step, new[1] - slope
        if s @ y > 0:
            history = [*history, (s, y)][-MEMORY:]
        b = b + s
        cost, slope, scale, least = new
    raise RuntimeError(f"difficulties are not within {tolerance} after {MOST_STEPS} steps")


def calibrate(attempts: DataFrame, questions: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Difficulties per question and abilities per attempt, both on the reported scale.

    Takes :func:`attempt_patterns` and :func:`question_totals`; ``store`` writes a table under a
    name and reads it back.  Higher is harder, or abler; a question as hard as an attempt is
    able is answered right half of the time.
    """
    spark: SparkSession = attempts.sparkSession
    attempts = store(attempts, "attempt_patterns")
    patterns = store(attempts.groupBy("items", "right").agg(F.count("*").alias("attempts")), "patterns")
    known = questions.select("item", "right").toPandas().sort_values("item")
    items = known["item"].to_numpy(np.int64)
    if len(np.unique(items)) < len(items):
        raise ValueError("two questions have the same hash")
    b = fit_difficulties(lambda b: _pass(patterns, items, b), known["right"].to_numpy(float))
    fitted = spark.sparkContext.broadcast((items, b))

    def abilities(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            owner, n, _, own = _flat(frame, *fitted.value)
            yield frame[list(ATTEMPT_KEYS)].assign(ability=CENTRE + UNIT * solve_abilities(owner, n, own, frame["right"].to_numpy(float)))

    table = spark.createDataFrame(pd.DataFrame({"item": items, "difficulty": CENTRE + UNIT * b}), "item long, difficulty double")
    return (questions.join(table, "item").select("question", "n", "difficulty"),
            attempts.mapInPandas(abilities, ", ".join(f"{c} string" for c in ATTEMPT_KEYS) + ", ability double"))
