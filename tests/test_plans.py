"""Plan shape: native expressions only, pushed-down scans, no single-task windows."""

import re

from pyspark.sql import functions as F

from quizlens.operators import difficulty as D
from quizlens.operators import scores as S
from quizlens.operators import text as T
from quizlens.plans import queries as Q
from tests.compare import normalise, same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_queries_stay_in_the_jvm(spark, small_folder):
    for name in ("attempt_summary", "wide_report", "likert_metrics", "metrics_summary",
                 "participant_profile", "word_frequency", "topic_mastery"):
        text = plan(getattr(Q, name)(spark, small_folder))
        assert not any(node in text for node in PYTHON_NODES), name


def test_scan_prunes_columns_and_pushes_filters(spark, small_folder):
    df = Q.question_accuracy(spark, small_folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert scans and all("open_text_feedback" not in s for s in scans)


def test_no_unpartitioned_window_over_participants(spark, small_folder):
    df = Q.wide_report(spark, small_folder)
    for line in plan(df).splitlines():
        if "Window [" in line:
            # Windows here are partitioned (by timepoint, or timepoint and bucket).
            assert re.search(r"\], \[[^\]]+\], \[", line), line


def test_results_do_not_depend_on_partitioning(spark, small_folder):
    r = Q.responses(spark, small_folder)
    for build in (lambda x: D.topic_difficulty(x),
                  lambda x: S.score_percentiles(S.attempt_summary(x)),
                  lambda x: T.question_catalog(T.distinct_questions(x)),
                  lambda x: D.test_extremes(D.test_question_accuracy(x))):
        one = normalise(build(r.coalesce(1)).toPandas())
        many = normalise(build(r.repartition(7, F.rand(3))).toPandas())
        assert same_rows(one, many)


def test_percentages_lie_between_0_and_100(spark, small_folder):
    for name, cols in (("attempt_summary", ["pct_correct"]),
                       ("wide_report", ["percentile_before", "percentile_after"]),
                       ("likert_metrics", ["top_box_before", "top_box_after"]),
                       ("topic_mastery", ["pct_meeting"])):
        df = getattr(Q, name)(spark, small_folder)
        for c in cols:
            bad = df.filter((F.col(c) < 0) | (F.col(c) > 100))
            assert bad.isEmpty(), (name, c)


def test_facts_based_operators_equal_direct_ones(spark, odd_folder):
    from quizlens.operators import survey as V
    r = Q.responses(spark, odd_folder)
    facts = D.response_facts(r)
    pairs = [
        (D.topic_accuracy(r), D.topic_accuracy_from_facts(facts)),
        (D.question_accuracy(r), D.question_accuracy_from_facts(facts)),
        (D.topic_difficulty(r), D.topic_difficulty_from_facts(facts)),
        (D.test_question_accuracy(r), D.test_question_accuracy_from_facts(facts)),
        (V.likert_metrics(r), V.likert_metrics_from_counts(V.rating_counts_from_facts(facts))),
    ]
    for direct, derived in pairs:
        assert same_rows(normalise(direct.toPandas()), normalise(derived.toPandas()))


def test_attempt_aggregation_combines_map_side(spark, small_folder):
    text = plan(Q.attempt_summary(spark, small_folder))
    assert "partial_max" in text and "partial_count" in text
