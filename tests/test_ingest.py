"""Table ingest and the shareable pseudonymised copy."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quizlens.operators import responses as R
from quizlens.plans import ingest as IG
from quizlens.sinks.storage import current_version
from tests.rows import quiz_table, survey_table

PRE = "RMF02_Pre_Kahoot.xlsx"


def test_pseudonyms_are_salted_prefixes_and_null_stays_null(spark):
    quiz = quiz_table(spark, [dict(file_name=PRE, player=p) for p in ["kiosk", "Kiosk", None]])
    survey = survey_table(spark, [dict(file_name=PRE, player="kiosk")])
    got = {r.player: r.pseudonym for r in
           R.player_pseudonyms(quiz, survey, salt="s1", length=12).collect()}
    assert got[None] is None
    assert got["kiosk"] == hashlib.sha256(b"s1kiosk").hexdigest()[:12]
    assert got["kiosk"] != got["Kiosk"]


def test_pseudonymized_export_writes_no_raw_identifier(spark, scratch):
    players = ["ann", "bob", None, "ann"]
    quiz = quiz_table(spark, [dict(file_name=PRE, player=p, question="q") for p in players])
    survey = survey_table(spark, [dict(file_name=PRE, player="cy", question="q")])
    out = f"{scratch}/shared"
    copy = IG.pseudonymized_export(quiz, survey, out)
    assert copy.count() == 5
    written = spark.read.parquet(current_version(spark, out))
    raw = {"ann", "bob", "cy"}
    assert written.filter(F.col("player").isin(*raw)).isEmpty()
    assert written.select("player").distinct().count() == 4


def test_table_ingest_is_partitioned_and_replaced_whole(spark, scratch):
    quiz = quiz_table(spark, [dict(file_name=PRE, player="a", question="q")])
    survey = survey_table(spark, [dict(file_name="RMF02_Post_Kahoot_Survey.xlsx", player="a",
                                       question="q")])
    out = f"{scratch}/responses"
    first = IG.response_table_ingest(quiz, survey, out)
    assert sorted((r.session, r.timepoint) for r in first.collect()) == [
        ("02", "post"), ("02", "pre")]
    version = current_version(spark, out)
    assert any(p.startswith("session=") for p in
               __import__("os").listdir(version.replace("file:", "")))
    IG.response_table_ingest(quiz, quiz_table(spark, []).limit(0), out)
    assert IG.read_responses(spark, out).count() == 1
    with pytest.raises(ValueError):
        IG.response_table_ingest(quiz.drop("player"), survey.drop("player"), out)
