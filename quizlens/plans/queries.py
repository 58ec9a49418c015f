"""Every query as a function of (spark, folder).

``folder`` holds the Parquet tables ``quiz_sheets``, ``survey_sheets`` and
``export_files``.  Each function reads what it needs and returns a DataFrame.
Most are lazy; those that write files or run streams do so when called, in a
fresh folder inside the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.operators import audit as A
from quizlens.operators import difficulty as D
from quizlens.operators import metrics as M
from quizlens.operators import profile as P
from quizlens.operators import responses as R
from quizlens.operators import scores as S
from quizlens.operators import survey as V
from quizlens.operators import text as T
from quizlens.operators import training as N
from quizlens.plans import ingest as IG
from quizlens.plans import report as RP
from quizlens.sinks.reports import CSV_READ_OPTIONS, read_csv_report, read_question_list
from quizlens.sinks.storage import new_run_folder, publish_table, read_published, write_and_read
from quizlens.sources import workbooks as W
from quizlens.sources.tables import read_export_files, read_response_tables


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """The typed response table of a folder's quiz and survey tables."""
    quiz, survey = read_response_tables(spark, folder)
    return R.conform_responses(quiz, survey)


def _attempts(spark, folder):
    return S.attempt_summary(responses(spark, folder))


def _wide(spark, folder):
    return S.wide_summary(_attempts(spark, folder))


# Responses and row-level rules -------------------------------------------------

def conform_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses(spark, folder)


def tag_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    return R.file_tags(*read_response_tables(spark, folder))


def union_exports(spark: SparkSession, folder: str) -> DataFrame:
    return R.union_exports(*read_response_tables(spark, folder))


def correctness_flag(spark: SparkSession, folder: str) -> DataFrame:
    return R.correctness_flags(*read_response_tables(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return R.coerce_numeric(*read_response_tables(spark, folder))


def question_number(spark: SparkSession, folder: str) -> DataFrame:
    return R.question_numbers(*read_response_tables(spark, folder))


def likert_encode(spark: SparkSession, folder: str) -> DataFrame:
    return R.likert_answers(*read_response_tables(spark, folder))


def classify_topic(spark: SparkSession, folder: str) -> DataFrame:
    return R.question_topics(*read_response_tables(spark, folder))


def pseudonymize(spark: SparkSession, folder: str) -> DataFrame:
    return R.player_pseudonyms(*read_response_tables(spark, folder))


def mask_survey_rows(spark: SparkSession, folder: str) -> DataFrame:
    quiz, survey = read_response_tables(spark, folder)
    return R.mask_survey_rows(R.conform_responses(quiz, survey, keep_raw_flag=True))


def keyword_match(spark: SparkSession, folder: str) -> DataFrame:
    return R.keyword_matches(responses(spark, folder))


def keyword_group_match(spark: SparkSession, folder: str) -> DataFrame:
    return R.keyword_group_matches(responses(spark, folder))


def knowledge_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.knowledge_rows(responses(spark, folder))


def likert_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.likert_rows(responses(spark, folder))


def timepoint_slice(spark: SparkSession, folder: str) -> DataFrame:
    return R.timepoint_slice(responses(spark, folder), "post")


def response_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.response_quality_audit(*read_response_tables(spark, folder))


def duplicate_export_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_export_audit(*read_response_tables(spark, folder))


# Scores ------------------------------------------------------------------------

def attempt_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _attempts(spark, folder)


def wide_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _wide(spark, folder)


def score_change(spark: SparkSession, folder: str) -> DataFrame:
    return S.score_change(_wide(spark, folder))


def target_flags(spark: SparkSession, folder: str) -> DataFrame:
    return S.target_flags(_wide(spark, folder))


def materialized_attempts(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The attempt summary written once to a run folder and read back.

    Percentile jobs use the attempts twice (score distribution and the join
    back); Catalyst prunes the two uses differently, so without this each
    would scan and type the responses again.
    """
    base = f"{new_run_folder(spark, job)}/attempts"
    publish_table(_attempts(spark, folder), base)
    return read_published(spark, base)


def score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return S.score_percentiles(materialized_attempts(spark, folder, "score_percentiles"))


def approx_score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_score_percentiles(
        materialized_attempts(spark, folder, "approx_score_percentiles"))


def cohort_score_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return S.cohort_score_kpis(_wide(spark, folder))


def target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    return S.target_attainment(_wide(spark, folder))


def session_score_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return S.session_score_kpis(_wide(spark, folder))


def paired_score_change(spark: SparkSession, folder: str) -> DataFrame:
    return S.paired_score_change(_wide(spark, folder))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_players(responses(spark, folder))


def wide_report(spark: SparkSession, folder: str) -> DataFrame:
    """Wide summary with score change, percentiles and target flags."""
    return S.wide_report(materialized_attempts(spark, folder, "wide_report"))


# Difficulty --------------------------------------------------------------------

def topic_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return D.topic_accuracy(responses(spark, folder))


def topic_improvement(spark: SparkSession, folder: str) -> DataFrame:
    return D.topic_improvement(D.topic_accuracy(responses(spark, folder)))


def question_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return D.question_accuracy(responses(spark, folder))


def topic_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    return D.topic_difficulty(responses(spark, folder))


def test_question_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return D.test_question_accuracy(responses(spark, folder))


def knowledge_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return D.knowledge_gaps(D.question_accuracy(responses(spark, folder)))


def topic_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return D.topic_extremes(D.topic_difficulty(responses(spark, folder)))


def test_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return D.test_extremes(D.test_question_accuracy(responses(spark, folder)))


def question_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    r = responses(spark, folder)
    return D.question_discrimination(r, S.attempt_summary(r))


def session_topic_improvement(spark: SparkSession, folder: str) -> DataFrame:
    return D.session_topic_improvement(D.response_facts(responses(spark, folder)))


def topic_mastery(spark: SparkSession, folder: str) -> DataFrame:
    return D.topic_mastery(responses(spark, folder))


def test_topic_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return D.test_topic_accuracy(responses(spark, folder))


# Training ----------------------------------------------------------------------

def session_participation(spark: SparkSession, folder: str) -> DataFrame:
    return N.session_participation(responses(spark, folder))


def training_needs(spark: SparkSession, folder: str) -> DataFrame:
    """Topics that each group still falls short in; also writes the players to train again."""
    out = new_run_folder(spark, "training_needs")
    publish_table(N.topic_results(responses(spark, folder)), f"{out}/results")
    results = read_published(spark, f"{out}/results")
    publish_table(N.players_to_retrain(results), f"{out}/players_to_retrain")
    return N.training_needs(results)


def answer_option_analysis(spark: SparkSession, folder: str) -> DataFrame:
    r = responses(spark, folder)
    return N.answer_option_analysis(r, S.attempt_summary(r))


# Survey ------------------------------------------------------------------------

def likert_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return V.likert_metrics(responses(spark, folder)).drop("construct_order")


def pooled_construct_scores(spark: SparkSession, folder: str) -> DataFrame:
    return V.pooled_construct_scores(responses(spark, folder))


def confidence_target(spark: SparkSession, folder: str) -> DataFrame:
    return V.confidence_target(V.pooled_construct_scores(responses(spark, folder)))


def confidence_attainment(spark: SparkSession, folder: str) -> DataFrame:
    return V.confidence_attainment(responses(spark, folder))


def rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return V.rating_pairs(responses(spark, folder))


def rating_improvement_rate(spark: SparkSession, folder: str) -> DataFrame:
    return V.rating_improvement_rate(V.rating_pairs(responses(spark, folder)))


def construct_change(spark: SparkSession, folder: str) -> DataFrame:
    return V.construct_change(responses(spark, folder))


def mean_construct_change(spark: SparkSession, folder: str) -> DataFrame:
    return V.mean_construct_change(V.construct_change(responses(spark, folder)))


def planned_change_rate(spark: SparkSession, folder: str) -> DataFrame:
    return V.planned_change_rate(responses(spark, folder))


def participant_constructs(spark: SparkSession, folder: str) -> DataFrame:
    return V.participant_constructs(responses(spark, folder))


# Text and profile --------------------------------------------------------------

def first_text(spark: SparkSession, folder: str) -> DataFrame:
    return T.first_text(responses(spark, folder))


def participant_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.participant_profile(responses(spark, folder))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return T.feedback_words(responses(spark, folder))


def word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return T.word_frequency(responses(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return T.top_words(T.word_frequency(responses(spark, folder)))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return T.approx_top_words(responses(spark, folder))


def distinct_questions(spark: SparkSession, folder: str) -> DataFrame:
    return T.distinct_questions(responses(spark, folder))


def question_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return T.question_catalog(T.distinct_questions(responses(spark, folder)))


# KPI table ---------------------------------------------------------------------

def metrics_long(spark: SparkSession, folder: str) -> DataFrame:
    return M.metrics_long(D.topic_improvement(D.topic_accuracy(responses(spark, folder))))


def kpi_responses(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The response columns of the KPI table, written once to a run folder and read back.

    The table has many aggregates over the same responses: each then scans a few typed
    columns instead of deriving them from raw text again.
    """
    return write_and_read(responses(spark, folder).select(*M.KPI_INPUTS), f"{new_run_folder(spark, job)}/responses")


def metrics_summary(spark: SparkSession, folder: str) -> DataFrame:
    r = kpi_responses(spark, folder, "metrics_summary")
    return M.metrics_summary(r, facts=RP.materialized_facts(r, new_run_folder(
        spark, "metrics_summary")))


# Report files ------------------------------------------------------------------
# Each writer publishes into a fresh folder inside the shared folder and returns
# what it wrote, read back from the files.

def _typed_csv(spark, version, columns, schema_of: DataFrame):
    types = {f.name: f.dataType.simpleString() for f in schema_of.schema.fields}
    ddl = ", ".join(f"`{c}` {types[c]}" for c in columns)
    return spark.read.schema(ddl).options(**CSV_READ_OPTIONS).csv(version)


def timepoint_summary_reports(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "timepoint_summary_reports")
    attempts = materialized_attempts(spark, folder, "timepoint_summary_reports")
    written = RP.timepoint_summary_reports(attempts, out)
    parts = [_typed_csv(spark, v, S.ATTEMPT_COLUMNS, attempts) for v in written.values()]
    return parts[0].unionByName(parts[1])


def wide_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "wide_summary_report")
    attempts = materialized_attempts(spark, folder, "wide_summary_report")
    version = RP.wide_summary_report(attempts, out)
    return _typed_csv(spark, version, S.WIDE_REPORT_COLUMNS, S.wide_report(attempts))


def metrics_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "metrics_summary_report")
    r = kpi_responses(spark, folder, "metrics_summary_report")
    version = RP.metrics_summary_report(r, out, facts=RP.materialized_facts(r, out))
    return read_csv_report(spark, version)


def participant_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "participant_summary_report")
    r = responses(spark, folder)
    version = RP.participant_summary_report(r, out)
    return _typed_csv(spark, version, P.PROFILE_COLUMNS, P.participant_profile(r))


def top_words_report(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "top_words_report")
    r = responses(spark, folder)
    written = read_csv_report(spark, RP.top_words_report(r, out)).select("word", F.col("count").cast("bigint"))
    return T.top_words(written)


def question_list_file(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "question_list_file")
    r = responses(spark, folder)
    return read_question_list(spark, RP.question_list_file(r, out))


def assessment_report(spark: SparkSession, folder: str) -> DataFrame:
    quiz, survey = read_response_tables(spark, folder)
    return RP.assessment_report(quiz, survey, new_run_folder(spark, "assessment_report"))


# Ingest ------------------------------------------------------------------------

def discover_exports(spark: SparkSession, folder: str) -> DataFrame:
    return W.discover_exports(read_export_files(spark, folder))


def _decoded(spark, folder, status_only=False):
    files = read_export_files(spark, folder)
    W.discover_exports(files)  # fails early if there is no workbook
    return W.decode_exports(files, status_only)


def validate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return W.workbook_status(_decoded(spark, folder, status_only=True))


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return W.workbook_cells(_decoded(spark, folder))


def export_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    responses_df, _ = IG.export_folder_ingest(read_export_files(spark, folder), new_run_folder(spark, "export_folder_ingest"))
    return responses_df


def response_table_ingest(spark: SparkSession, folder: str) -> DataFrame:
    quiz, survey = read_response_tables(spark, folder)
    return IG.response_table_ingest(quiz, survey, new_run_folder(spark, "response_table_ingest"))


def pseudonymized_export(spark: SparkSession, folder: str) -> DataFrame:
    quiz, survey = read_response_tables(spark, folder)
    return IG.pseudonymized_export(quiz, survey, new_run_folder(spark, "pseudonymized_export"))


# Incremental jobs --------------------------------------------------------------
# Each reads the tables as streams into a fresh folder, runs until every
# available row is processed, and returns the resulting table.

def live_attempt_scores(spark: SparkSession, folder: str) -> DataFrame:
    from quizlens.streaming import live
    from quizlens.streaming.batches import stream_table
    out = new_run_folder(spark, "live_attempt_scores")
    q = live.start_live_attempt_scores(stream_table(spark, folder, "quiz_sheets"),
                                       stream_table(spark, folder, "survey_sheets"), out)
    q.awaitTermination()
    return live.current_attempt_scores(spark, out)


def live_top_words(spark: SparkSession, folder: str) -> DataFrame:
    from quizlens.streaming import live
    from quizlens.streaming.batches import stream_table
    out = new_run_folder(spark, "live_top_words")
    q = live.start_live_word_counts(stream_table(spark, folder, "quiz_sheets"),
                                    stream_table(spark, folder, "survey_sheets"), out)
    q.awaitTermination()
    return live.current_top_words(spark, out)


def export_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from quizlens.streaming import exports
    from quizlens.streaming.batches import stream_table
    out = new_run_folder(spark, "export_stream_ingest")
    q = exports.start_export_stream_ingest(stream_table(spark, folder, "export_files"), out)
    q.awaitTermination()
    return exports.ingested_responses(spark, out)
