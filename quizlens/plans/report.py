"""The reporting job and its report writers.

``assessment_report`` conforms the response tables once, publishes the
typed table (cutting lineage, so every report reads compact columnar data
instead of re-deriving it), then writes the seven reports:

==================  ==============================================
output              file
==================  ==============================================
question_list       numbered distinct questions (text)
pre_summary         attempts before training (CSV)
post_summary        attempts after training (CSV)
wide_summary        participants side by side with change (CSV)
metrics_summary     KPI table as Metric, Value (CSV, one file)
participant_summary participant profile (CSV)
top_words           twenty most frequent feedback words (CSV)
==================  ==============================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens import config
from quizlens.operators import difficulty as D
from quizlens.operators import metrics as M
from quizlens.operators import profile as P
from quizlens.operators import responses as R
from quizlens.operators import scores as S
from quizlens.operators import text as T
from quizlens.sinks.reports import read_csv_report, write_csv_report, write_question_list
from quizlens.sinks.storage import new_run_folder, write_and_read

OUTPUTS = ("question_list", "pre_summary", "post_summary", "wide_summary",
           "metrics_summary", "participant_summary", "top_words")

CSV_HEADERS = {
    "player": "Player",
    "intended_application_post": "Intended Application_post",
    "intended_application_pre": "Intended Application_pre",
    "feedback_post": "Open Text Feedback_post",
    "feedback_pre": "Open Text Feedback_pre",
}


def _with_headers(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(CSV_HEADERS.get(c, c)) for c in df.columns])


def timepoint_summary_reports(attempts: DataFrame, out: str) -> dict[str, str]:
    """Write the pre and post attempt summaries; returns output -> version folder."""
    written = {}
    for tp in ("pre", "post"):
        part = attempts.filter(F.col("timepoint") == tp).select(*S.ATTEMPT_COLUMNS)
        written[f"{tp}_summary"] = write_csv_report(
            _with_headers(part), f"{out}/{tp}_summary", order_by=("Player", "session"))
    return written


def wide_summary_report(attempts: DataFrame, out: str,
                        target: float = config.TARGET_SCORE) -> str:
    wide = S.wide_report(attempts, target)
    return write_csv_report(_with_headers(wide), f"{out}/wide_summary",
                            order_by=("Player", "session"))


def materialized_facts(r: DataFrame, out: str) -> DataFrame:
    """Response facts written once to ``{out}/_facts`` and read back (a small table)."""
    return write_and_read(D.response_facts(r), f"{out}/_facts")


def metrics_summary_report(r: DataFrame, out: str, attempts: DataFrame | None = None,
                           facts: DataFrame | None = None, has_planned_change: bool = True) -> str:
    kpi = M.metrics_summary(r, attempts=attempts, facts=facts, has_planned_change=has_planned_change)
    return write_csv_report(M.metrics_csv_rows(kpi), f"{out}/metrics_summary", single_file=True)


def participant_summary_report(r: DataFrame, out: str, has_text: tuple[str, ...] = (
        "intended_application", "feedback")) -> str:
    """Participant profile CSV; free-text columns appear only for supplied inputs."""
    prof = P.participant_profile(r)
    drop = [f"{c}_{tp}" for c in ("intended_application", "feedback") if c not in has_text
            for tp in ("post", "pre")]
    return write_csv_report(_with_headers(prof.drop(*drop)), f"{out}/participant_summary",
                            order_by=("Player", "session"))


def top_words_report(r: DataFrame, out: str, n: int = config.TOP_WORDS_N) -> str:
    top = T.top_words(T.word_frequency(r), n)
    return write_csv_report(top.orderBy("rank").select("word", "count"), f"{out}/top_words",
                            single_file=True)


def question_list_file(r: DataFrame, out: str) -> str:
    lines = T.question_lines(T.question_catalog(T.distinct_questions(r)))
    return write_question_list(lines, f"{out}/question_list")


def _supplied_text(*raw: DataFrame) -> tuple[str, ...]:
    cols = set()
    for df in raw:
        cols.update(df.columns)
    present = []
    if "intended_application" in cols:
        present.append("intended_application")
    if "open_text_feedback" in cols:
        present.append("feedback")
    return tuple(present)


def assessment_report(quiz: DataFrame, survey: DataFrame, out: str) -> DataFrame:
    """Write all reports under ``out``; returns one (output, rows) row per output.

    Fails only when the inputs hold no response row.
    """
    spark = quiz.sparkSession
    R.check_required_columns(quiz, survey)
    r = R.conform_responses(quiz, survey)
    if r.isEmpty():
        raise ValueError("no response rows to report on")
    # The reports read the responses many times, and attempts feed three of them.  Both are
    # written once, away from the reports, so that raw text is typed only once.
    work = new_run_folder(spark, "assessment_work")
    r = write_and_read(r.select(*M.KPI_INPUTS, *P.TEXT_COLUMNS), f"{work}/responses")
    attempts = write_and_read(S.attempt_summary(r), f"{work}/attempts")

    versions = {"question_list": question_list_file(r, out)}
    versions.update(timepoint_summary_reports(attempts, out))
    versions["wide_summary"] = wide_summary_report(attempts, out)
    versions["metrics_summary"] = metrics_summary_report(
        r, out, attempts, materialized_facts(r, work),
        has_planned_change="planned_change" in {*quiz.columns, *survey.columns})
    text = _supplied_text(quiz, survey)
    versions["participant_summary"] = participant_summary_report(r, out, text)
    if "feedback" in text:
        versions["top_words"] = top_words_report(r, out)

    counts = []
    for name in OUTPUTS:
        if name not in versions:
            continue
        if name == "question_list":
            n = T.distinct_questions(r).count()
        else:
            n = read_csv_report(spark, versions[name]).count()
        counts.append((name, int(n)))
    return spark.createDataFrame(counts, "output string, rows bigint")
