"""Reports on cleaned responses, against plain Python on invented rows and on the given tables."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quizlens import config
from quizlens.operators import copying, guessing, history, learning, release, reliability
from quizlens.operators import scores as S
from quizlens.plans import insight as I
from quizlens.plans import queries as Q

ANSWERS = "file_name string, session string, timepoint string, player string, question string, is_correct boolean, answer string"


def test_transitions(spark):
    def rows(player, question, pre, post, session="01"):
        return ([("f", session, "pre", player, question, c, "a") for c in pre] + [("f", session, "post", player, question, c, "a") for c in post])

    data = (rows("a", "q", [False], [True]) + rows("b", "q", [True], [False]) + rows("c", "q", [True, True], [True]) + rows("d", "q", [False], [False])
            + rows("a", "q", [False], [True], "02") + rows("kiosk", "q", [True, False], [True]) + rows("e", "q", [True], []) + rows(None, "q", [True], [True])
            + rows("a", None, [True], [True]) + rows("a", "only pre", [True], [None]))
    got = [tuple(r) for r in learning.question_transitions(spark.createDataFrame(data, ANSWERS)).collect()]
    assert got == [("q", 5, 2, 1, 1, 1)]


def alpha(table):
    """Cronbach's alpha of a table of attempts by items with gaps."""
    items = [c for c in table if table[c].count() > 1]
    if not items:
        return None
    covariances = [c for a, b in itertools.combinations(items, 2) if not math.isnan(c := table[a].cov(table[b], min_periods=2))]
    k, v = len(items), np.mean([table[c].var() for c in items])
    c = np.mean(covariances) if covariances else None
    return k, int(table[items].notna().any(axis=1).sum()), None if c is None or k == 1 or v + (k - 1) * c == 0 else k * c / (v + (k - 1) * c)


def test_reliability_matches_numpy(spark):
    rng = np.random.default_rng(1)
    name, words = config.PARTICIPANT_CONSTRUCTS[0]
    items = [f"{words[0]} {k}" for k in range(5)]
    rows = [(f"p{p}", "01", "post", q, int(np.clip(rng.normal(2.5 + p % 3 / 2, 1), 1, 4))) for p in range(40) for q in items if rng.random() < 0.7]
    rows += [("p1", "01", "post", items[0], 4), ("solo", "01", "pre", items[0], 3), ("p1", "01", "pre", items[0], 1), (None, "01", "post", items[0], 1)]
    rows += [("p1", "01", "post", f"{words[0]} seldom rated", k) for k in (None, None, 4)]
    h = spark.createDataFrame(rows, "player string, session string, timepoint string, question string, likert_score int")
    found = reliability.construct_reliability(h, reliability.construct_items(h))
    got = {(r.construct, r.timepoint): (r["items"], r.attempts, r.alpha) for r in found.collect() if r.construct == name}
    frame = pd.DataFrame(rows, columns=["player", "session", "timepoint", "question", "score"]).query("question in @items").dropna()
    for timepoint, own in frame.groupby("timepoint"):
        wanted = alpha(own.pivot_table(index="player", columns="question", values="score", aggfunc="mean"))
        assert got[name, timepoint][:2] == wanted[:2] and got[name, timepoint][2] == (None if wanted[2] is None else pytest.approx(wanted[2]))


def test_copied_answers_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for file in ("f1", "f2"):
        own = {p: {q: rng.choice(["right", "x", "y", "z"], p=[0.3, 0.4, 0.2, 0.1]) for q in range(20)} for p in range(25)}
        own[30] = own[3] | {0: "z"}
        rows += [(file, "01", "pre", f"p{p}", f"q{q}", a == "right", str(a)) for p, answers in own.items() for q, a in answers.items()]
    rows += [("f1", "01", "pre", "p1", "q1", False, None), ("f1", "01", "pre", None, "q1", False, "x"), ("f1", "01", "pre", "p2", "q2", True, "right")]
    answers = defaultdict(list)
    for file, _, _, player, question, right, answer in rows:
        if player:
            answers[file, player, question].append((right, answer))
    wrong = {k: v[0][1] for k, v in answers.items() if len(set(v)) == 1 and not v[0][0] and v[0][1]}
    counts = defaultdict(Counter)
    for (_, _, question), answer in wrong.items():
        counts[question][answer] += 1
    alike = {q: sum(n * n for n in c.values()) / sum(c.values()) ** 2 for q, c in counts.items()}
    wanted = {}
    for file in ("f1", "f2"):
        for a, b in itertools.combinations(sorted({p for f, p, _ in wrong if f == file}), 2):
            both = [q for q in alike if (file, a, q) in wrong and (file, b, q) in wrong]
            shared, spread = sum(wrong[file, a, q] == wrong[file, b, q] for q in both), np.ones(1)
            for q in both:
                spread = np.convolve(spread, [1 - alike[q], alike[q]])
            if spread[shared:].sum() <= 0.001:
                wanted[file, a, b] = (len(both), shared, pytest.approx(spread[shared:].sum()))
    got = copying.shared_wrong_answers(copying.wrong_answers(spark.createDataFrame(rows, ANSWERS)))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == wanted and ("f1", "p3", "p30") in wanted


def test_wrong_answers_are_compared_by_number(spark):
    # Answers made up for the test.  Those of b and e count: a also got it right, c left it blank, d changed it.
    rows = [("f", "01", "pre", p, "q", right, answer) for p, right, answer in
            [("a", False, "x"), ("a", True, "y"), ("b", False, "x"), ("b", False, "x"), ("c", False, None), ("d", False, "x"), ("d", False, "z"), ("e", False, "")]]
    saved = {}

    def save(df, name):
        saved[name] = df.checkpoint()
        return saved[name]

    wrong = copying.wrong_answers(spark.createDataFrame(rows, ANSWERS), save)
    assert dict(wrong.dtypes) == {"file_name": "string", "player": "string", "question": "bigint", "answer": "bigint", "alike": "double"}
    texts = wrong.join(saved["choices"], F.col("answer") == F.col("choice"))
    assert sorted(tuple(r) for r in texts.select("player", "question_text", "answer_text", "alike").collect()) == [("b", "q", "x", 0.5), ("e", "q", "", 0.5)]


def test_guessers_are_found(spark):
    rng = np.random.default_rng(3)
    # Times and verdicts made up for the test: a third of the answers are guesses of about two seconds.
    fast = rng.random(3000) < 0.3
    seconds = np.exp(np.where(fast, np.log(2), np.log(15)) + rng.normal(0, 0.4, 3000))
    right = rng.random(3000) < np.where(fast, 0.25, 0.8)
    rows = [("f", k, "p", "q", float(s), bool(c)) for k, (s, c) in enumerate(zip(seconds, right))]
    rows += [("f", k, "p", "even", 5.0, True) for k in range(100)] + [("f", k, "p", "few", 5.0, True) for k in range(99)]
    rows += [("f", 1, "p", "q", t, True) for t in (0.0, -1.0, None, float("inf"), float("nan"))]
    h = spark.createDataFrame(rows, "file_name string, row_no long, player string, question string, answer_time_sec double, is_correct boolean")
    answers = guessing.timed_answers(h)
    fitted = guessing.rapid_guessing(guessing.time_counts(answers)).cache()
    got = {r.question: r for r in fitted.collect()}
    assert set(got) == {"q", "even"} and got["q"].n == 3000 and got["even"].spread == 0.1
    for name, wanted, near in (("share_fast", 0.3, 0.04), ("seconds_fast", 2, 0.2), ("seconds_slow", 15, 1), ("spread", 0.4, 0.03), ("correct_fast", 0.25, 0.06), ("correct_slow", 0.8, 0.04)):
        assert abs(got["q"][name] - wanted) < near
    chances = {r.row_no: r.fast for r in guessing.fast_chances(answers, fitted).where("question = 'q'").collect()}
    assert np.mean([(chances[k] > 0.5) == f for k, f in enumerate(fast)]) > 0.97


def test_history_ends_with_todays_figures(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        r = Q.responses(spark, folder).cache()
        got = history.kpi_history(r).orderBy("month").collect()
        months = [x.month for x in got]
        assert all((b.year - a.year) * 12 + b.month - a.month == 1 for a, b in zip(months, months[1:]))
        for row in (got[len(got) // 2], got[-1]):
            known = r.where(F.col("exported_at") < F.add_months(F.lit(row.month), 1).cast("timestamp"))
            wide = S.wide_summary(S.attempt_summary(known))
            assert tuple(row)[1:] == pytest.approx((*S.cohort_score_kpis(wide).first(), *S.target_attainment(wide).first()))
        r.unpersist()
    assert history.kpi_history(r.limit(0)).count() == 0


def test_released_groups_are_large_enough(spark):
    counts = spark.createDataFrame([("01", "a", "t", "x", 6), ("01", "a", "t", "y", 3), ("01", "a", "t", None, 2), ("01", "a", "u", "x", 4), ("01", "b", "u", "x", 2),
                                    ("02", None, None, None, 4), ("03", "a", "t", "x", 2), ("03", "b", "u", "y", 3)],
                                   "session string, role string, team string, experience string, rows long")
    got = {(r.session, r.role, r.team, r.experience): (r.shown_role, r.shown_team, r.shown_experience) for r in release.coarser_groups(counts, 5).collect()}
    assert got == {("01", "a", "t", "x"): ("a", "t", "x"), ("01", "a", "t", "y"): ("a", "t", None), ("01", "a", "t", None): ("a", "t", None),
                   ("01", "a", "u", "x"): (None, None, None), ("01", "b", "u", "x"): (None, None, None), ("03", "a", "t", "x"): (None, None, None), ("03", "b", "u", "y"): (None, None, None)}


@pytest.mark.parametrize("name", ["shareable_results", "question_transitions", "construct_reliability", "rapid_guessing", "shared_wrong_answers"])
def test_jobs_run_on_given_tables(spark, odd_folder, name):
    got = getattr(I, name)(spark, odd_folder)
    assert "player" not in got.columns and got.count() > 0 or name == "shared_wrong_answers"
    if name == "shareable_results":
        assert got.groupBy("session", "role", "team", "experience").count().where("count < 5").count() == 0
