"""Streaming jobs end equal to their batch counterparts, across batch splits and restarts."""

import os

from pyspark.sql import functions as F

from quizlens.operators import responses as R
from quizlens.operators import scores as S
from quizlens.operators import text as T
from quizlens.plans.ingest import export_folder_ingest
from quizlens.sources.tables import read_export_folder, read_response_tables
from quizlens.streaming import exports, live
from quizlens.streaming.batches import attempt_folder, latest_snapshot, stream_table
from tests.compare import normalise, same_rows
from tests.workbook_files import workbook_bytes


def split_table(df, folder, name, parts):
    """Write a table as several files so a stream reads it in several batches."""
    path = f"{folder}/{name}.parquet"
    df.repartition(parts).write.parquet(path)
    return path


def same(a, b):
    x, y = normalise(a.toPandas()), normalise(b.toPandas())
    if not same_rows(x, y):
        extra = [r for r in x if r not in y][:3]
        missing = [r for r in y if r not in x][:3]
        print(f"{len(x)} vs {len(y)} rows; extra {extra}; missing {missing}")
    return same_rows(x, y)


def test_live_attempt_scores_survive_restart(spark, small_folder, scratch):
    quiz, survey = read_response_tables(spark, small_folder)
    landing = f"{scratch}/landing"
    half_q = quiz.filter(F.col("row_no") % 2 == 0)
    rest_q = quiz.filter(F.col("row_no") % 2 == 1)
    split_table(half_q, landing, "quiz_sheets", 3)
    split_table(survey, landing, "survey_sheets", 2)
    out = f"{scratch}/live"
    q = live.start_live_attempt_scores(stream_table(spark, landing, "quiz_sheets", 1),
                                       stream_table(spark, landing, "survey_sheets", 1), out,
                                       compact_every=2)
    q.awaitTermination()
    # A batch interrupted before its commit marker is never read.
    os.makedirs(attempt_folder(f"{out}/updates", 999) + "/rows")
    rest_q.repartition(2).write.mode("append").parquet(f"{landing}/quiz_sheets.parquet")
    q = live.start_live_attempt_scores(stream_table(spark, landing, "quiz_sheets", 1),
                                       stream_table(spark, landing, "survey_sheets", 1), out,
                                       compact_every=2)
    q.awaitTermination()
    assert latest_snapshot(spark, f"{out}/updates")[0] >= 2
    got = live.current_attempt_scores(spark, out)
    want = S.attempt_summary(R.conform_responses(quiz, survey))
    assert same(got, want)


def test_live_top_words(spark, small_folder, scratch):
    quiz, survey = read_response_tables(spark, small_folder)
    landing = f"{scratch}/landing"
    split_table(quiz, landing, "quiz_sheets", 3)
    split_table(survey, landing, "survey_sheets", 2)
    out = f"{scratch}/words"
    q = live.start_live_word_counts(stream_table(spark, landing, "quiz_sheets", 1),
                                    stream_table(spark, landing, "survey_sheets", 1), out,
                                    compact_every=1)
    q.awaitTermination()
    want = T.top_words(T.word_frequency(R.conform_responses(quiz, survey)))
    assert same(live.current_top_words(spark, out), want)


def test_export_stream_equals_batch_ingest(spark, scratch):
    landing = f"{scratch}/exports"
    os.makedirs(landing)
    header = ["Player", "Question", "Correct / Incorrect", "Current Total Score (points)",
              "Answer Time (seconds)", "Answer"]

    def put(name, player, mtime):
        path = f"{landing}/{name}"
        with open(path, "wb") as fh:
            fh.write(workbook_bytes([header, [player, "Which RMF roles accept risk?",
                                              "Correct", 100, 2, "A"]]))
        os.utime(path, (mtime, mtime))

    put("RMF01_Pre_Kahoot.xlsx", "ann", 1_700_000_000)
    put("RMF01_Post_Kahoot.xlsx", "ann", 1_700_100_000)
    with open(f"{landing}/RMF02_Pre_Kahoot.xlsx", "wb") as fh:
        fh.write(b"not a workbook")
    out = f"{scratch}/stream"
    q = exports.start_export_stream_ingest(exports.landing_stream(spark, landing), out)
    q.awaitTermination()
    # A late file, older than those already read, and a copy under a second name.
    put("RMF02_Post_Kahoot.xlsx", "bob", 1_600_000_000)
    put("RMF01_Post_Kahoot (1).xlsx", "ann", 1_700_200_000)
    q = exports.start_export_stream_ingest(exports.landing_stream(spark, landing), out)
    q.awaitTermination()
    streamed = exports.ingested_responses(spark, out)
    batch, status = export_folder_ingest(read_export_folder(spark, landing), f"{scratch}/b")
    assert streamed.count() == 4
    assert same(streamed, batch)
    assert same(exports.ingested_status(spark, out), status)
