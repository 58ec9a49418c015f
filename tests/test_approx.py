"""Approximate operators stay within their stated error bounds of the exact ones."""

from pyspark.sql import functions as F

from quizlens.operators import responses as R
from quizlens.operators import scores as S
from quizlens.operators import text as T
from quizlens.plans.queries import responses
from tests.rows import survey_table


def test_approx_percentiles_within_one_point(spark, odd_folder):
    attempts = S.attempt_summary(responses(spark, odd_folder))
    exact = S.score_percentiles(attempts)
    approx = S.approx_score_percentiles(attempts)
    j = exact.join(approx.withColumnRenamed("percentile_before", "ab")
                   .withColumnRenamed("percentile_after", "aa"), ["player", "session"])
    worst = j.agg(F.max(F.abs(F.col("percentile_before") - F.col("ab"))),
                  F.max(F.abs(F.col("percentile_after") - F.col("aa"))),
                  F.count_if(F.col("percentile_before").isNull() != F.col("ab").isNull()))
    b, a, null_mismatch = worst.first()
    assert b <= 1.0 and a <= 1.0 and null_mismatch == 0


def test_approx_percentiles_small_input(spark):
    rows = [dict(file_name="RMF01_Pre_Kahoot.xlsx", player=p, question="q",
                 current_total_score_points=s) for p, s in
            [("a", "10"), ("b", "20"), ("c", "20"), ("d", "30")]]
    attempts = S.attempt_summary(R.conform_responses(survey_table(spark, rows)))
    got = {r.player: r.percentile_before for r in
           S.approx_score_percentiles(attempts).collect()}
    want = {"a": 25, "b": 62.5, "c": 62.5, "d": 100}
    assert all(abs(got[k] - want[k]) <= 1 for k in want)
    assert got["b"] == got["c"]


def test_approx_distinct_players_within_five_percent(spark, odd_folder):
    r = responses(spark, odd_folder)
    exact = r.groupBy("session", "timepoint").agg(F.countDistinct("player").alias("n"))
    approx = S.approx_distinct_players(r)
    j = exact.join(approx, ["session", "timepoint"])
    assert j.filter(F.abs(F.col("players_estimate") - F.col("n")) > 0.05 * F.col("n")).isEmpty()


def test_approx_top_words_bounds(spark, odd_folder):
    r = responses(spark, odd_folder)
    freq = T.word_frequency(r)
    total = freq.agg(F.sum("count")).first()[0]
    twentieth = T.top_words(freq).orderBy(F.desc("rank")).first()["count"]
    approx = T.approx_top_words(r).join(freq, "word", "left")
    rows = approx.collect()
    assert len(rows) <= 20
    assert all(abs(x.count_estimate - x["count"]) <= 0.001 * total for x in rows)
    assert all(x["count"] >= twentieth - 0.002 * total for x in rows)
    must = freq.filter(F.col("count") > twentieth + 0.002 * total).select("word")
    assert must.join(approx, "word", "left_anti").isEmpty()


def test_top_words_with_few_counters_stay_within_bound(spark):
    # Made-up comments with a skewed vocabulary, larger than the sketch.
    rows = [dict(file_name="RMF01_Post_Kahoot.xlsx", player="p", question="q",
                 open_text_feedback=" ".join(["pace"] * (i % 7) + [f"w{i}", f"v{i % 97}", "slides"]))
            for i in range(600)]
    r = R.conform_responses(survey_table(spark, rows)).repartition(5)
    freq = T.word_frequency(r)
    total = freq.agg(F.sum("count")).first()[0]
    est = T.approx_top_words(r, n=5, counters=50).join(freq, "word").collect()
    assert {"pace", "slides"} <= {x.word for x in est}
    assert all(abs(x["count"] - x.count_estimate) <= 3.5 * total / 50 for x in est)
    assert T.approx_top_words(r.limit(0)).count() == 0
