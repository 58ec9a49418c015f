"""Cleaned responses, star schema, forecasts, calibration and intervals, on small invented rows and given tables."""

import datetime
import glob

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quizlens.operators import calibration as C
from quizlens.operators import forecast as FC
from quizlens.operators import harmonize as H
from quizlens.operators import responses as R
from quizlens.operators import scores as S
from quizlens.operators import star as ST
from quizlens.operators.intervals import draw_sums, gain_intervals
from quizlens.operators.lookup import look_up, mark_known
from quizlens.plans import insight as I
from tests.rows import quiz_table, survey_table

PRE, POST = "C1_RMF01_Pre_Kahoot.xlsx", "C1_RMF01_Post_Kahoot.xlsx"


def test_lookup_finds_common_and_rare_keys(spark):
    keys = ["common"] * 3000 + [f"k{i}" for i in range(40)] + [None] * 50
    rows = spark.createDataFrame([("f", i, k) for i, k in enumerate(keys)], "file_name string, row_no long, key string")
    table = spark.createDataFrame([("common", 1, None)] + [(f"k{i}", i, "x") for i in range(0, 40, 2)], "key string, a int, b string")
    got = {r.row_no: (r.key, r.a, r.b) for r in look_up(rows, table, "key").collect()}
    assert len(got) == len(keys) == look_up(rows, table, "key").count()
    known = {"common": (1, None)} | {f"k{i}": (i, "x") for i in range(0, 40, 2)}
    assert all(got[i] == (k, *known.get(k, (None, None))) for i, k in enumerate(keys))


def test_marks_miss_no_known_key(spark):
    rows = spark.range(20000).select(F.when(F.col("id") % 100 != 7, F.col("id")).alias("key"))
    known = spark.range(0, 20000, 50).select(F.xxhash64("id"))
    got = mark_known(rows, "known", F.when(F.col("key").isNotNull(), F.xxhash64("key")), known)
    flags = [(r.key, r.known) for r in got.collect()]
    assert len(flags) == 20000 and all(known for key, known in flags if key is not None and key % 50 == 0)
    assert not any(known for key, known in flags if key is None) and sum(known for _, known in flags) < 500


def test_cleaning_moves_only_rows_that_change(spark):
    """Rows that are shuffled come out in another order, so the others must keep theirs."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        quiz = quiz_table(spark, [dict(file_name=PRE, row_no=k, player=f"p{k}", question="Who?") for k in range(1, 400)]
                          + [dict(file_name=PRE, row_no=1, player="p1", question="Who?"), dict(file_name=PRE, row_no=400, player="P2 ", question="who ?")])
        single, _ = H.without_copies(quiz, survey_table(spark, []), spark.createDataFrame([], "source string, file_name string"))
        assert [r.row_no for r in single.collect() if r.row_no > 1] == list(range(2, 401)) and single.count() == 400
        players = H.main_spellings(quiz, "player", H.player_group(F.col("player")))
        questions = H.main_spellings(quiz, "question", H.question_group(F.col("question")))
        got = H.respell(quiz, players, questions).collect()
        assert [r.row_no for r in got if 2 < r.row_no < 400] == list(range(3, 400)) and len(got) == 401
        assert {(r.player, r.question) for r in got if r.row_no in (2, 400)} == {("P2 ", "Who?")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_harmonized_rows(spark):
    def row(player, question="Who?", **more):
        return dict(file_name=PRE, player=player, question=question, correct_incorrect="Correct") | more

    rows = [row("ann"), row(" Ann "), row("ANN"), row("ANN", "who ?"), row("Bob", "FIPS‑199"), row("bob", "fips-199"), row("bob", "FIPS 199"),
            row(None, None), row("\tann", "Who?"), row("ann", row_no=1)]
    again = [r | {"file_name": "later copy " + POST} for r in rows[:2]] + [r | {"file_name": POST} for r in rows[:2]]
    quiz = quiz_table(spark, rows + [r | {"row_no": k} for k, r in enumerate([*again[:2]], 1)] + [r | {"row_no": k} for k, r in enumerate(again[2:], 1)])
    survey = survey_table(spark, [dict(file_name=PRE, row_no=1, player="ann", question="Who?", answer="Agree")])
    single = H.without_copies(quiz, survey, H.copied_files(quiz, survey))
    r = R.conform_responses(*single)
    # One of the two equal files stays, and one of the two first rows; the survey's first row is another row.
    assert r.count() == 9 + 2 + 1
    players = H.main_spellings(r, "player", H.player_group(F.col("player")))
    questions = H.main_spellings(r, "question", H.question_group(F.col("question")))
    main = {x.player: x.main for x in players.collect()}
    assert main == {"ann": "ann", " Ann ": "ann", "ANN": "ann", "Bob": "bob", "bob": "bob", "\tann": "\tann"}
    assert {x.question: x.main for x in questions.collect()} == {
        "Who?": "Who?", "who ?": "Who?", "FIPS‑199": "FIPS‑199", "fips-199": "FIPS‑199", "FIPS 199": "FIPS 199"}
    got = H.respell(r, players, questions)
    assert got.columns == r.columns and got.count() == r.count()
    assert {x.player for x in got.collect()} == {"ann", "bob", "\tann", None}
    assert {(x.question, x.topic) for x in got.collect()} == {("Who?", "Other"), ("FIPS‑199", "Other"), ("FIPS 199", "FIPS‑199"), (None, "Other")}


@pytest.mark.parametrize("name", ["small_folder", "odd_folder"])
def test_harmonized_table_and_its_maps(spark, name, request):
    folder = request.getfixturevalue(name)
    got = I.harmonized_responses(spark, folder)
    quiz, survey = spark.read.parquet(f"{folder}/quiz_sheets.parquet"), spark.read.parquet(f"{folder}/survey_sheets.parquet")
    copies = {(r.source, r.file_name) for r in H.copied_files(quiz, survey).collect()}
    wanted = sum(sum((source, f) not in copies for f, _ in {(r.file_name, r.row_no) for r in raw.select("file_name", "row_no").collect()})
                 for source, raw in (("quiz_sheets", quiz), ("survey_sheets", survey)))
    assert got.count() == wanted and got.columns == R.conform_responses(quiz, survey).columns
    for column, group in (("player", H.player_group), ("question", H.question_group)):
        spellings = got.select(column).distinct().where(F.col(column).isNotNull())
        assert spellings.count() == spellings.select(group(F.col(column))).distinct().count()


def test_star_schema_rows(spark):
    day = datetime.datetime(2025, 1, 2)
    quiz = quiz_table(spark, [
        dict(file_name=PRE, player="ann", role="old", team="t", question="q"), dict(file_name=POST, player="ann", role="new", exported_at=day),
        dict(file_name=PRE, player=None, role="nobody's"), dict(file_name=PRE, player="", question="q"), dict(file_name=PRE, player="ann", question="q", row_no=1)])
    r = R.conform_responses(quiz)
    star = ST.star_schema(r)
    ST.check_keys(star)
    assert {(x.player, x.role, x.team) for x in star.participants.collect()} == {("ann", "new", "t"), (None, None, None), ("", None, None)}
    joined = ST.joined_star(star)
    assert joined.count() == 5 and joined.where("player IS NULL AND role IS NULL AND question IS NULL").count() == 1
    assert sorted(map(str, joined.select("player", "question", "timepoint").collect())) == sorted(map(str, r.select("player", "question", "timepoint").collect()))
    for broken in (star._replace(participants=star.participants.where("player IS NULL")), star._replace(tests=star.tests.union(star.tests))):
        with pytest.raises(ValueError, match="no row or several"):
            ST.check_keys(broken)


def test_star_schema_keys_are_stable(spark, odd_folder):
    first, second = ({tuple(r) for r in I.bi_star_schema(spark, odd_folder).select("participant_key", "player", "question_key", "question").collect()} for _ in range(2))
    assert first == second and I.bi_star_schema(spark, odd_folder).count() == R.conform_responses(
        spark.read.parquet(f"{odd_folder}/quiz_sheets.parquet"), spark.read.parquet(f"{odd_folder}/survey_sheets.parquet")).count()


def attempts(spark, n=400):
    """Invented scores: those after training depend on those before and on the session."""
    rng = np.random.default_rng(1)
    rows = []
    for k in range(n):
        before, session = float(rng.integers(2000, 9000)), f"0{k % 3 + 1}"
        rows.append((f"p{k}", session, f"S{session}", "pre", before, 10, 5, 50.0, 3.0))
        if k % 8:
            rows.append((f"p{k}", session, f"S{session}", "post", before * 0.5 + 1000 * (k % 3) + float(rng.normal(0, 300)), 10, 5, 50.0, None))
    return spark.createDataFrame(rows, "player string, session string, session_name string, timepoint string, final_score double, "
                                       "total_questions long, num_correct long, pct_correct double, avg_answer_time_sec double")


def test_forecast_beats_the_mean_and_sees_no_later_score(spark):
    known = attempts(spark)
    rows = FC.mark_held_out(FC.forecast_rows(known)).cache()
    model = FC.fit_forecast(rows)
    scores = FC.forecast_scores(model, rows)
    error = FC.forecast_errors(scores).first()
    assert 35 <= error.held_out <= 105 and error.forecast_error < 0.5 * error.mean_error
    assert scores.count() == 400 and scores.where("expected_score IS NULL").count() == 0 and scores.where("held_out AND label IS NULL").count() == 0
    # The same model gives the same forecasts when all later scores are changed.
    changed = known.withColumn("final_score", F.when(F.col("timepoint") == "post", -F.col("final_score")).otherwise(F.col("final_score")))
    again = FC.forecast_scores(model, FC.mark_held_out(FC.forecast_rows(changed)))
    assert {(r.player, r.expected_score) for r in scores.collect()} == {(r.player, r.expected_score) for r in again.collect()}
    with pytest.raises(ValueError, match="nothing to learn"):
        FC.fit_forecast(FC.mark_held_out(FC.forecast_rows(known.where("timepoint = 'pre'"))))


def test_forecast_job_stores_its_model(spark, small_folder):
    got = I.post_score_forecast(spark, small_folder)
    path = max(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/post_score_forecast/*/model"))
    assert PipelineModel.load(path).stages and got.count() > 0 and got.where("expected_score IS NULL OR held_out IS NULL").count() == 0


def direct_difficulties(rows):
    """Newton's method on all abilities and difficulties at once."""
    attempts, questions = (sorted({r[k] for r in rows}) for k in (0, 1))
    x = np.zeros((len(rows), len(attempts) + len(questions)))
    for k, (a, q, _) in enumerate(rows):
        x[k, attempts.index(a)], x[k, len(attempts) + questions.index(q)] = 1, -1
    y, w = np.array([r[2] for r in rows], float), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), x.T @ (p - y) + w)
    return dict(zip(questions, 500 + 100 * w[len(attempts):])), dict(zip(attempts, 500 + 100 * w[:len(attempts)]))


def test_difficulties_match_a_direct_solution(spark):
    rng = np.random.default_rng(2)
    rows = [(f"p{a}", f"q{q}", bool(rng.random() < 1 / (1 + np.exp(q / 3 - a / 20)))) for a in range(60) for q in range(12) if rng.random() < 0.6]
    rows += [("kiosk", f"q{k % 12}", k % 5 > 1) for k in range(3000)] + [("p1", "once", False)]
    quiz = quiz_table(spark, [dict(file_name=PRE, player=a, question=q, correct_incorrect="Correct" if c else "no") for a, q, c in rows]
                      + [dict(file_name=PRE, player=None, question="q1"), dict(file_name=PRE, player="p1", question=None)])
    r = R.conform_responses(quiz)
    found, abilities = C.calibrate(C.attempt_patterns(r), C.question_totals(r), lambda df, name: df.cache())
    wanted, able = direct_difficulties(rows)
    got = {x.question: (x.n, x.difficulty) for x in found.collect()}
    assert got.keys() == wanted.keys() and all(abs(got[q][1] - wanted[q]) <= 0.1 for q in wanted)
    assert got["once"][0] == 1 and all(abs(x.ability - able[x.player]) <= 0.2 for x in abilities.collect())


def test_intervals_agree_with_plain_resampling(spark):
    wide = S.wide_summary(attempts(spark, 90)).cache()
    got = {r.session: r for r in gain_intervals(wide).collect()}
    rng = np.random.default_rng(3)
    for session, own in wide.toPandas().groupby("session"):
        scores = own[["final_score_pre", "final_score_post"]].to_numpy(float)
        gains = np.sort([np.nanmean(x[:, 1]) - np.nanmean(x[:, 0]) for x in (scores[rng.integers(0, len(scores), len(scores))] for _ in range(4000))])
        assert 0.01 <= (gains <= got[session].low).mean() <= 0.04 and 0.01 <= (gains >= got[session].high).mean() <= 0.04
    assert {tuple(r) for r in gain_intervals(wide).collect()} == {tuple(r) for r in got.values()}
    alone = gain_intervals(wide.where("final_score_post IS NULL")).collect()
    assert alone and all(r.low is None and r.high is None for r in alone)


def test_draws_over_blocks_take_all_participants(spark):
    frame = S.wide_summary(attempts(spark, 9)).toPandas().query("session == '01'").assign(block=0)
    sizes = np.array([3.0, 5.0])
    parts = [draw_sums(frame.assign(block=k), sizes, 50) for k in (0, 1)]
    assert (parts[0]["n_pre"] + parts[1]["n_pre"] == 8).all() and parts[0]["n_pre"].nunique() > 1


def test_star_schema_sorts_no_whole_table(spark):
    """The first aggregate over the responses needs no sorted rows."""
    r = R.conform_responses(quiz_table(spark, [{"file_name": PRE, "player": "ann", "question": "Q?"}]))
    for table in ST.star_schema(r)[:3]:
        plan = table._jdf.queryExecution().executedPlan().toString()
        first = [line for line in plan.splitlines() if "Aggregate(" in line][-1]
        assert "HashAggregate(" in first, plan


def test_spellings_are_grouped_after_counting(spark):
    rows = spark.createDataFrame([("Q?",), ("q ?",), ("Q?",), (None,)], "question string")
    found = H.main_spellings(rows, "question", H.question_group(F.col("question")))
    assert {tuple(x) for x in found.collect()} == {("Q?", "Q?", 2), ("q ?", "Q?", 1)}
    assert "isnotnull(regexp_replace" not in found._jdf.queryExecution().optimizedPlan().toString()
