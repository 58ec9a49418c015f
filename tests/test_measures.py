"""Scores, mastery and discrimination against values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from quizlens.operators import audit as A
from quizlens.operators import difficulty as D
from quizlens.operators import scores as S
from quizlens.operators import training as N
from tests.rows import quiz_table, survey_table


@pytest.mark.parametrize("threshold", [29, 57])
def test_mastery_counts_shares_right_at_the_threshold(spark, threshold):
    rows = [(f"RMF01_Pre_Kahoot.xlsx", i, "ann", "t", i < threshold) for i in range(100)]
    r = spark.createDataFrame(rows, "file_name string, row_no long, player string, topic string, is_correct boolean")
    got = D.topic_mastery(r, threshold=threshold).first()
    assert (got.players, got.pct_meeting) == (1, 100.0)


def test_one_extreme_score_leaves_percentiles_right(spark):
    scores = spark.range(5000).select(F.lit("pre").alias("timepoint"), F.col("id").cast("double").alias("score"))
    scores = scores.union(spark.createDataFrame([("pre", 1e12)], scores.schema))
    got = {r.score: r.percentile for r in S.score_ranks(scores).collect()}
    assert len(got) == 5001 and got[0.0] == 0.02 and got[1e12] == 100.0 and got[2500.0] == 50.01


def test_discrimination_by_hand(spark):
    # Three attempts score 100, 50 and 0 percent; "q" is right in the first two, "same" always.
    rows = [(p, "01", "pre", q, c) for p, q, c in [
        ("a", "q", True), ("b", "q", True), ("c", "q", False), ("a", "same", True), ("b", "same", True), ("a", "q", True)]]
    r = spark.createDataFrame(rows, "player string, session string, timepoint string, question string, is_correct boolean")
    attempts = spark.createDataFrame([("a", "01", "pre", 100.0), ("b", "01", "pre", 50.0), ("c", "01", "pre", 0.0)],
                                     "player string, session string, timepoint string, pct_correct double")
    got = {x.question: x for x in D.question_discrimination(r, attempts).collect()}
    # Flags 1, 1, 1, 0 against scores 100, 100, 50, 0: covariance 15.625, deviations 0.4330 and 41.4578.
    assert got["q"].n == 4 and got["q"].pct_correct == 75.0
    assert got["q"].discrimination == pytest.approx(15.625 / (0.1875 ** 0.5 * 1718.75 ** 0.5))
    assert got["same"].discrimination is None


def test_only_equal_files_are_duplicates(spark):
    def export(name, answers):
        return [{"file_name": name, "row_no": i, "player": "ann", "answer": a} for i, a in enumerate(answers)]

    rows = (export("b.xlsx", ["x", None]) + export("a.xlsx", ["x", None]) + export("c.xlsx", ["x", None])
            + export("one cell differs.xlsx", ["x", "y"]) + export("row repeated.xlsx", ["x", None])
            + [{"file_name": "row repeated.xlsx", "row_no": 1, "player": "ann"}])
    got = A.duplicate_export_audit(quiz_table(spark, rows), survey_table(spark, export("d.xlsx", ["x", None]))).collect()
    assert sorted(map(tuple, got)) == [("quiz_sheets", f, "a.xlsx", 2) for f in ("b.xlsx", "c.xlsx")]


def test_participation_by_hand(spark):
    # ann takes both tests of both sessions, bob only the first pre test, eve only the second post test.
    taken = [("ann", "01", "pre"), ("ann", "01", "post"), ("ann", "02", "pre"), ("ann", "02", "post"), ("ann", "02", "post"),
             ("bob", "01", "pre"), ("eve", "02", "post"), (None, "01", "pre")]
    r = spark.createDataFrame([(p, s, f"Training {s}", t) for p, s, t in taken],
                              "player string, session string, session_name string, timepoint string")
    got = sorted(map(tuple, N.session_participation(r).collect()))
    assert got == [("01", "Training 01", 1, 1, 0, 50.0, 2, 1), ("02", "Training 02", 1, 0, 1, 100.0, 1, 0)]


def test_exactly_at_the_threshold_needs_no_training(spark):
    answers = [("ann", i < 4) for i in range(5)] + [("bob", i < 3) for i in range(5)]
    r = spark.createDataFrame([(p, "dev", None, "new", "post", "t", c) for p, c in answers],
                              "player string, role string, team string, experience string, timepoint string, topic string, is_correct boolean")
    results = N.topic_results(r)
    got = {x.attribute: tuple(x)[1:] for x in N.training_needs(results, threshold=80).collect()}
    assert got == {a: (v, "t", 2, 70.0, 1, 50.0) for a, v in [("role", "dev"), ("team", None), ("experience", "new")]}
    assert [tuple(x) for x in N.players_to_retrain(results, threshold=80).collect()] == [("bob", "t", 5, 60.0)]


def test_answer_options_by_hand(spark):
    rows = [("a", "pre", "q", "x", True), ("a", "post", "q", "x", True), ("b", "pre", "q", "y", False), (None, "pre", "q", "y", False)]
    r = spark.createDataFrame([(p, "01", "Training 01", *rest) for p, *rest in rows],
                              "player string, session string, session_name string, timepoint string, question string, answer string, is_correct boolean")
    attempts = spark.createDataFrame([("a", "01", "Training 01", "pre", 90.0), ("a", "01", "Training 01", "post", 100.0), ("b", "01", "Training 01", "pre", 10.0)],
                                     "player string, session string, session_name string, timepoint string, pct_correct double")
    got = {x.answer: tuple(x)[2:] for x in N.answer_option_analysis(r, attempts).collect()}
    assert got["x"] == (1, 1, pytest.approx(100 / 3), 100.0, 2, 95.0)
    assert got["y"] == (2, 0, pytest.approx(200 / 3), 0.0, 0, 10.0)
