"""Row-level rules and the odd cases of the report semantics."""

import pytest
from pyspark.sql import functions as F

from quizlens.config import CONFIDENCE_GROUPS
from quizlens.functions import expressions as X
from quizlens.operators import difficulty as D
from quizlens.operators import responses as R
from quizlens.operators import survey as V
from quizlens.operators import text as T
from tests.rows import quiz_table, survey_table

PRE = "RMF01_Pre_Kahoot.xlsx"
POST = "RMF01_Post_Kahoot.xlsx"


def values(spark, expr, inputs, dtype="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"x {dtype}")
    return [row[0] for row in df.select(expr(F.col("x"))).collect()]


def test_blank_verdict_is_wrong_and_missing_column_is_null(spark):
    quiz = quiz_table(spark, [dict(file_name=PRE, player="a", correct_incorrect="",
                                   answer="A", question="q")])
    survey = survey_table(spark, [dict(file_name=PRE, player="a", answer="A", question="q")])
    flags = [row.is_correct for row in R.conform_responses(quiz, survey).collect()]
    assert sorted(flags, key=str) == [False, None]


def test_likert_lookup_is_exact_but_case_blind(spark):
    got = values(spark, X.likert_encode, ["Neutral", "Agree ", "AGREE", "Strongly  Agree",
                                          "agree.", None, "strongly disagree"])
    assert got == [None, None, 3, None, None, None, 1]


def test_question_numbers(spark):
    assert values(spark, X.question_number, ["3 Quiz", "Q2.10", "Intro", None,
                                             "12 - Survey"]) == [3, 2, None, None, 12]


def test_decimal_text(spark):
    got = values(spark, X.parse_decimal, ["1e3", "1,200", "12d", "NaN", " 950", ".5", "-3.5",
                                          "", "n/a", "timeout", "-", "4,5", "1e999", "+7"])
    assert got == [1000.0, None, None, None, 950.0, 0.5, -3.5, None, None, None, None, None,
                   None, 7.0]


def test_two_decimal_rounding_ties_to_even(spark):
    got = values(spark, lambda c: X.round2(X.safe_percent(F.lit(1), c)), [32], "int")
    assert got == [3.12]
    assert values(spark, X.round2, [-0.001, 1.005, 2.675], "double")[0] == 0.0


def test_confidence_target_rounds_up_to_half(spark):
    assert values(spark, X.ceil_to_step, [3.0, 3.01, 2.5, 2.51], "double") == [3.0, 3.5, 2.5, 3.0]


def test_ascii_hyphen_does_not_match_confidence_keyword(spark):
    kws = CONFIDENCE_GROUPS[0].keywords
    got = values(spark, lambda c: X.keyword_match(c, kws),
                 ["I use NIST 800-53 daily", "I use NIST 800‑53 daily", None])
    assert got == [False, True, False]


def test_topic_rules_first_match_wins(spark):
    got = values(spark, X.classify_topic, [
        "Does FIPS 199 govern security categorization?", "What is in a System Description?",
        None, "Unrelated"])
    assert got == ["Security Categorization", "System Description", "Other", "Other"]


def test_construct_matched_only_by_quiz_rows_gives_nulls(spark):
    quiz = quiz_table(spark, [dict(file_name=PRE, player="a", question="Is this useful?",
                                   correct_incorrect="Correct", answer="Yes")])
    row = V.likert_metrics(R.conform_responses(quiz)).filter("construct = 'usefulness'").first()
    assert (row.mean_before, row.mean_after, row.pct_increase, row.top_box_before,
            row.top_box_after) == (None, None, None, None, None)


def test_only_pre_files_and_null_question_do_not_fail(spark):
    quiz = quiz_table(spark, [
        dict(file_name=PRE, player="a", question=None, correct_incorrect="Correct",
             answer="Agree", current_total_score_points="10"),
        dict(file_name=PRE, player="a", question="I can compose each section.",
             correct_incorrect=None, answer="Agree", current_total_score_points="20")])
    r = R.conform_responses(quiz)
    att = V.confidence_attainment(r).first()
    assert att.target is None and att.pct_meeting is None
    assert V.mean_construct_change(V.construct_change(r)).first().mean_change is None
    lm = V.likert_metrics(r).filter("construct = 'confidence_3'").first()
    assert lm.mean_before == 3.0 and lm.mean_after is None


def test_all_tied_test_has_same_hardest_and_easiest(spark):
    quiz = quiz_table(spark, [
        dict(file_name=PRE, player="a", question=q, correct_incorrect="Correct", answer="x")
        for q in ["b question", "a question", "c question"]])
    row = D.test_extremes(D.test_question_accuracy(R.conform_responses(quiz))).first()
    assert row.hardest_question == row.easiest_question == "a question"


def test_planned_change_rate(spark):
    survey = survey_table(spark, [
        dict(file_name=POST, player="a", question="This will improve my work.", answer="Agree",
             planned_change=v) for v in ["x", " ", None, "\t"]])
    row = V.planned_change_rate(R.conform_responses(survey)).first()
    assert (row.n, row.pct_planned) == (3, 33.33)


def test_feedback_tokens(spark):
    # Made-up feedback text for the test.
    survey = survey_table(spark, [dict(file_name=POST, player="a", question="q",
                                       open_text_feedback="Don't rush; well-run, très bien! "
                                                          "The 😀 pace\tpace")])
    words = T.feedback_words(R.conform_responses(survey)).first().words
    assert words == ["dont", "rush", "wellrun", "très", "bien", "pace", "pace"]


def test_post_file_with_prep_counts_as_pre(spark):
    quiz = quiz_table(spark, [dict(file_name="RMF01_Post_Kahoot_prep.xlsx", player="a")])
    assert R.conform_responses(quiz).first().timepoint == "pre"


def test_untaggable_file_name_fails(spark):
    quiz = quiz_table(spark, [dict(file_name="RMF1_Pre_Kahoot.xlsx", player="a")])
    with pytest.raises(Exception, match="RMF1_Pre_Kahoot.xlsx"):
        R.conform_responses(quiz).collect()


def test_rating_pairs_weights_equal_naive_join(spark):
    rows = []
    for player in ["a", "a", None, "b", None]:
        for f, ans in [(PRE, "Agree"), (PRE, "Disagree"), (POST, "Strongly Agree"),
                       (POST, "Agree")]:
            rows.append(dict(file_name=f, player=player, question="My role is clear",
                             answer=ans))
    r = R.conform_responses(survey_table(spark, rows))
    weighted = V.rating_pairs(r).agg(F.sum("pairs"), F.sum(F.when(F.col("improved"),
                                                                  F.col("pairs")))).first()
    lk = R.likert_rows(r)
    pre = lk.filter("timepoint = 'pre'").select(F.col("player").alias("p1"),
                                               F.col("likert_score").alias("b"))
    post = lk.filter("timepoint = 'post'").select(F.col("player").alias("p2"),
                                                 F.col("likert_score").alias("a"))
    naive = pre.join(post, pre.p1.eqNullSafe(post.p2))
    assert weighted[0] == naive.count()
    assert weighted[1] == naive.filter("a > b").count()


def test_required_columns_checked(spark):
    df = spark.createDataFrame([("f", 1)], "file_name string, row_no bigint")
    with pytest.raises(ValueError, match="player"):
        R.check_required_columns(df)
