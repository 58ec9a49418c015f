"""Jobs that go beyond the report: cleaned responses, a star schema, forecasts and calibration.

Each takes ``(spark, folder)`` like the functions in ``queries``, writes its tables into the
shared folder and returns the main one.  A table is published under its job's name, so a
reader of that name finds the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.operators import calibration as C
from quizlens.operators import copying as CP
from quizlens.operators import forecast as FC
from quizlens.operators import guessing as G
from quizlens.operators import harmonize as H
from quizlens.operators import responses as R
from quizlens.operators import scores as S
from quizlens.operators import star as ST
from quizlens.operators import history, learning, release, reliability
from quizlens.operators.intervals import gain_intervals as intervals
from quizlens.sinks.storage import new_run_folder, new_version_path, shared_folder, write_and_read
from quizlens.sources.tables import read_response_tables


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return R.conform_responses(*read_response_tables(spark, folder))


def harmonized(spark: SparkSession, folder: str, out: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Responses counted once, with united spellings; both maps are written below ``out``.

    With ``columns``, only these are read and returned.
    """
    quiz, survey = read_response_tables(spark, folder)
    copies = write_and_read(H.copied_files(quiz, survey), f"{out}/copied_files")
    rows = R.conform_responses(*H.without_copies(quiz, survey, copies))
    if columns:
        rows = rows.select(*dict.fromkeys(("file_name", "row_no", "player", "question", *columns)))
    rows = write_and_read(rows, f"{out}/single_rows")
    players = write_and_read(H.main_spellings(rows, "player", H.player_group(F.col("player"))), f"{out}/player_spellings")
    questions = write_and_read(H.main_spellings(rows, "question", H.question_group(F.col("question"))), f"{out}/question_wordings")
    return H.respell(rows, players, questions)


def harmonized_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned response table, also written, with the map of each spelling to its main one."""
    out = f"{shared_folder(spark)}/harmonized_responses"
    return write_and_read(harmonized(spark, folder, out), f"{out}/responses")


def bi_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema, check its keys, and return it joined."""
    out = new_version_path(f"{shared_folder(spark)}/bi_star_schema")
    made = ST.star_schema(_responses(spark, folder))
    star = ST.Star(*[write_and_read(table, f"{out}/{name}") for name, table in made._asdict().items()])
    ST.check_keys(star)
    return ST.joined_star(star)


def post_score_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast scores after training; writes the fitted model and its error on held-out participants."""
    out = new_run_folder(spark, "post_score_forecast")
    rows = write_and_read(FC.mark_held_out(FC.forecast_rows(S.attempt_summary(_responses(spark, folder)))), f"{out}/rows")
    model = FC.fit_forecast(rows)
    model.write().save(f"{out}/model")
    scores = write_and_read(FC.forecast_scores(model, rows), f"{out}/scores")
    write_and_read(FC.forecast_errors(scores), f"{out}/errors")
    return scores.drop("label")


def question_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Difficulty of every question; also writes the ability of every attempt on the same scale."""
    out = new_run_folder(spark, "question_calibration")
    r = _responses(spark, folder)
    questions, abilities = C.calibrate(C.attempt_patterns(r), write_and_read(C.question_totals(r), f"{out}/totals"),
                                       lambda df, name: write_and_read(df, f"{out}/{name}"))
    write_and_read(abilities, f"{out}/abilities")
    return questions


def gain_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Score gain of every session with the 95 percent interval around it."""
    out = new_run_folder(spark, "gain_intervals")
    wide = write_and_read(S.wide_summary(S.attempt_summary(_responses(spark, folder))), f"{out}/wide")
    gains = S.session_score_kpis(wide).select("session", "session_name", "gain")
    return gains.join(intervals(wide), "session").select("session", "session_name", "gain", "low", "high")


def question_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per question, how many participants learned it, lost it, always or never knew it."""
    h = harmonized(spark, folder, new_run_folder(spark, "question_transitions"), ("session", "timepoint", "is_correct"))
    return learning.question_transitions(h)


def construct_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Cronbach's alpha of every survey construct before and after training."""
    out = new_run_folder(spark, "construct_reliability")
    h = harmonized(spark, folder, out, ("session", "timepoint", "likert_score"))
    return reliability.construct_reliability(h, write_and_read(reliability.construct_items(h), f"{out}/items"))


def rapid_guessing(spark: SparkSession, folder: str) -> DataFrame:
    """Fast and slow answers per question; also writes each answer's probability of being a fast one."""
    out = new_run_folder(spark, "rapid_guessing")
    answers = G.timed_answers(harmonized(spark, folder, out, ("is_correct", "answer_time_sec")))
    fitted = write_and_read(G.rapid_guessing(G.time_counts(answers)), f"{out}/questions")
    write_and_read(G.fast_chances(answers, fitted), f"{out}/answers")
    return fitted


def shared_wrong_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of participants in one sitting who share more wrong answers than chance explains."""
    out = new_run_folder(spark, "shared_wrong_answers")
    h = harmonized(spark, folder, out, ("is_correct", "answer"))
    wrong = CP.wrong_answers(h, lambda df, name: write_and_read(df, f"{out}/{name}"))
    return CP.shared_wrong_answers(write_and_read(wrong, f"{out}/wrong_answers"))


def shareable_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results without names, written so that every mix of session, role, team and experience covers five people."""
    out = new_run_folder(spark, "shareable_results")
    h = harmonized(spark, folder, f"{out}/work", ("exported_at", "session", "session_name", "timepoint", "role", "team", "experience",
                                                  "total_points", "is_correct", "answer_time_sec"))
    wide = write_and_read(S.wide_summary(S.attempt_summary(h)), f"{out}/work/wide")
    details = write_and_read(ST.latest_details(h), f"{out}/work/details")
    return write_and_read(release.shareable_results(wide, details), f"{shared_folder(spark)}/shareable_results/table")


def kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """The score KPIs as they stood at the end of each month."""
    return history.kpi_history(_responses(spark, folder))
