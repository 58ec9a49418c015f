"""Report files: headers, row order, text layout, and the KPI table against its parts."""

import glob

import pytest
from pyspark.sql import functions as F

from quizlens.operators import difficulty as D
from quizlens.operators import metrics as M
from quizlens.operators import scores as S
from quizlens.operators import text as T
from quizlens.plans import report as RP
from quizlens.plans.queries import responses
from quizlens.sinks.reports import read_question_list, write_question_list
from quizlens.sinks.storage import current_version
from quizlens.sources.tables import read_response_tables


@pytest.fixture(scope="module")
def written(spark, small_folder):
    import tempfile
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    quiz, survey = read_response_tables(spark, small_folder)
    counts = {r.output: r.rows for r in RP.assessment_report(quiz, survey, out).collect()}
    return out, counts


def _read_text(spark, out, name):
    version = current_version(spark, f"{out}/{name}")
    parts = sorted(glob.glob(f"{version.replace('file:', '')}/part-*"))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_all_seven_outputs(written):
    _, counts = written
    assert set(counts) == set(RP.OUTPUTS)
    assert counts["top_words"] == 20 and all(v > 0 for v in counts.values())


def test_csv_headers_and_order(spark, written):
    out, counts = written
    text = _read_text(spark, out, "wide_summary")
    lines = text.split("\n")
    assert lines[0] == ("Player,session,session_name,avg_answer_time_sec_post,"
                        "avg_answer_time_sec_pre,final_score_post,final_score_pre,"
                        "num_correct_post,num_correct_pre,pct_correct_post,pct_correct_pre,"
                        "total_questions_post,total_questions_pre,score_change,improved_flag,"
                        "percentile_before,percentile_after,meets_target_before,"
                        "meets_target_after")
    keys = [tuple(line.split(",")[:2]) for line in lines[1:] if line]
    assert keys == sorted(keys) and len(keys) == counts["wide_summary"]
    pre = _read_text(spark, out, "pre_summary").split("\n")
    assert pre[0].startswith("Player,session,session_name,timepoint,final_score")
    assert all(",pre," in line for line in pre[1:] if line)
    prof = _read_text(spark, out, "participant_summary").split("\n")[0]
    assert prof.endswith("Intended Application_post,Intended Application_pre,"
                         "Open Text Feedback_post,Open Text Feedback_pre")


def test_question_list_layout(spark, written, small_folder):
    out, counts = written
    text = _read_text(spark, out, "question_list")
    catalog = T.question_lines(T.question_catalog(T.distinct_questions(
        responses(spark, small_folder)))).orderBy("n").collect()
    assert text == "".join(f"{row.line}\n\n" for row in catalog)
    assert catalog[0].line.startswith("001: ")


def test_any_question_survives_the_list(spark, scratch):
    questions = ["plain", "two\n\nparts", "ends\n", "\nbegins", "\n\n007: looks numbered\n\n", "a: b", "é", " "]
    catalog = T.question_lines(spark.createDataFrame(list(enumerate(questions, 1)), "n int, question string"))
    got = read_question_list(spark, write_question_list(catalog, f"{scratch}/list"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, catalog.collect()))


def test_kpi_blocks_equal_their_operators(spark, small_folder):
    r = responses(spark, small_folder)
    kpi = M.metrics_summary(r)
    rows = {(x.block, x.position): x for x in kpi.collect()}
    cohort = S.cohort_score_kpis(S.wide_summary(S.attempt_summary(r))).first()
    assert [rows[(1, i)].value for i in (1, 2, 3, 4)] == [
        cohort.mean_before, cohort.mean_after, cohort.gain, cohort.pct_improved]
    long = M.metrics_long(D.topic_improvement(D.topic_accuracy(r))).orderBy("topic", "position")
    assert [(x.metric, x.value) for x in long.collect()] == [
        (rows[(3, i)].metric, rows[(3, i)].value) for i in range(1, 1 + long.count())]
    ext = D.test_extremes(D.test_question_accuracy(r)).orderBy("session", "timepoint").collect()
    block8 = [rows[(8, i)].value_text for i in range(1, 2 * len(ext) + 1)]
    assert block8 == [t for e in ext for t in (e.hardest_text, e.easiest_text)]
    assert all(k[0] in range(1, 14) for k in rows)
    csv = M.metrics_csv_rows(kpi).collect()
    assert csv[0].Metric == "Average knowledge score before training"
    assert kpi.filter(F.col("value").isNotNull() & F.col("value_text").isNotNull()).isEmpty()
    assert tuple(kpi.columns) == M.KPI_COLUMNS
    named = [(x.metric_id, x.subject) for x in rows.values()]
    assert len(set(named)) == len(named)
    assert {x.subject for x in rows.values() if x.metric == "Average confidence before training"} <= {
        "confidence_1", "confidence_2", "confidence_3"}
    without = M.metrics_summary(r, has_planned_change=False)
    assert {x.block for x in kpi.collect()} - {x.block for x in without.select("block").distinct().collect()} == {11}


def test_kpi_values_are_plain_decimals(spark):
    kpi = spark.createDataFrame(
        [(1, 1, 12345678.9, None), (1, 2, 72.0, None), (1, 3, 0.25, None), (1, 4, None, "a question"),
         (1, 5, None, None), (1, 6, -10.5, None)],
        "block int, position int, value double, value_text string").withColumn("metric", F.lit("m"))
    assert [x.Value for x in M.metrics_csv_rows(kpi).collect()] == [
        "12345678.9", "72.0", "0.25", "a question", None, "-10.5"]


def test_report_fails_only_without_responses(spark, scratch):
    from tests.rows import quiz_table, survey_table
    with pytest.raises(ValueError, match="no response rows"):
        RP.assessment_report(quiz_table(spark, []), survey_table(spark, []), f"{scratch}/r")
    # One survey-only response: every block may be empty or null, the job still runs.
    survey = survey_table(spark, [dict(file_name="RMF03_Post_Kahoot_Survey.xlsx",
                                       player="p", question="Was it useful?", answer="Agree")])
    counts = {r.output: r.rows for r in
              RP.assessment_report(quiz_table(spark, []), survey, f"{scratch}/s").collect()}
    assert counts["post_summary"] == 1 and counts["pre_summary"] == 0


def test_reports_read_typed_responses(spark, small_folder, scratch, monkeypatch):
    """Raw text is typed once; the reports start from what was written then."""
    read = []
    for name in ("question_list_file", "participant_summary_report", "top_words_report"):
        def watched(r, *rest, write=getattr(RP, name)):
            read.extend(r.inputFiles())
            return write(r, *rest)
        monkeypatch.setattr(RP, name, watched)
    RP.assessment_report(*read_response_tables(spark, small_folder), f"{scratch}/report")
    assert read and not any("_sheets.parquet" in f for f in read)
