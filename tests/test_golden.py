"""A hand-worked case: two sessions' worth of rows for four players, values worked by hand."""

import pytest

from quizlens.operators import difficulty as D
from quizlens.operators import responses as R
from quizlens.operators import scores as S
from quizlens.operators import survey as V
from tests.rows import quiz_table

Q3 = "How many impact levels does FIPS 199 define?"
Q5 = "Which RMF roles accept risk?"
Q12 = "I understand my role and responsibilities."
Q14 = "I can detail/describe the key RMF roles."
PRE, POST = "RMF01_Pre_Kahoot.xlsx", "RMF01_Post_Kahoot.xlsx"

ROWS = [
    ("ann", PRE, Q5, "Correct", "A", "3000", "4"),
    ("ann", PRE, Q3, "Incorrect", "B", "3000", "6"),
    ("ann", PRE, Q12, "Incorrect", "Disagree", "3000", "2"),
    ("ann", PRE, Q14, "Incorrect", "Agree", "3000", "4"),
    ("ann", POST, Q5, "CORRECT", "A", "3000", "3"),
    ("ann", POST, Q3, "Correct", "A", "6000", "5"),
    ("ann", POST, Q12, "Correct", "Agree", "6000", "2"),
    ("ann", POST, Q14, "Correct", "Strongly Agree", "6000", "2"),
    ("bob", PRE, Q5, "Correct", "A", "3000", "8"),
    ("bob", PRE, Q3, None, None, "3000", "timeout"),
    ("bob", POST, Q5, "Incorrect", "B", "0", "7"),
    ("bob", POST, Q3, "Correct", "A", "3000", "9"),
    ("bob", POST, Q14, "Incorrect", "Disagree", "3000", "2"),
    ("cy", PRE, Q5, "Incorrect", "B", "0", "10"),
    ("dee", POST, Q12, "Incorrect", "Agree", "0", "1"),
    (None, POST, Q3, "Incorrect", "B", "0", "5"),
]


@pytest.fixture(scope="module")
def r(spark):
    quiz = quiz_table(spark, [
        dict(player=p, file_name=f, question=q, correct_incorrect=v, answer=a,
             current_total_score_points=t, answer_time_seconds=s)
        for p, f, q, v, a, t, s in ROWS])
    return R.conform_responses(quiz).cache()


def by(df, *keys):
    return {tuple(row[k] for k in keys): row for row in df.collect()}


def test_attempt_summary(r):
    got = by(S.attempt_summary(r), "player", "timepoint")
    want = {("ann", "pre"): (3000, 2, 1, 50, 4), ("ann", "post"): (6000, 2, 2, 100, 3),
            ("bob", "pre"): (3000, 2, 1, 50, 8), ("bob", "post"): (3000, 2, 1, 50, 6),
            ("cy", "pre"): (0, 1, 0, 0, 10), ("dee", "post"): (0, 0, 0, None, 1)}
    assert set(got) == set(want)
    for k, (score, n, c, pct, t) in want.items():
        row = got[k]
        assert (row.final_score, row.total_questions, row.num_correct, row.pct_correct,
                row.avg_answer_time_sec) == (score, n, c, pct, t)


def test_change_and_percentiles(r):
    attempts = S.attempt_summary(r)
    wide = S.wide_report(attempts)
    got = by(wide, "player")
    assert (got[("ann",)].score_change, got[("ann",)].improved_flag) == (3000, 1)
    assert (got[("bob",)].score_change, got[("bob",)].improved_flag) == (0, 0)
    assert (got[("cy",)].score_change, got[("cy",)].improved_flag) == (None, 0)
    pct = {k[0]: (v.percentile_before, v.percentile_after) for k, v in got.items()}
    assert pct == {"ann": (83.33, 100.0), "bob": (83.33, 66.67), "cy": (33.33, None),
                   "dee": (None, 33.33)}


def test_cohort_kpis(r):
    wide = S.wide_summary(S.attempt_summary(r))
    k = S.cohort_score_kpis(wide).first()
    assert (k.mean_before, k.mean_after, k.gain, k.pct_improved) == (2000, 3000, 1000, 25)
    t = S.target_attainment(wide).first()
    assert (t.pct_target_before, t.pct_target_after) == (0, 25)


def test_topic_improvement(r):
    got = by(D.topic_improvement(D.topic_accuracy(r)), "topic")
    assert tuple(got[("FIPS‑199",)])[1:] == (0.0, 66.67, 66.67)
    assert tuple(got[("Other",)])[1:] == (None, None, None)
    assert tuple(got[("RMF Roles",)])[1:] == (66.67, 50.0, -16.67)


def test_likert_metrics(r):
    got = by(V.likert_metrics(r), "construct")
    assert set(got) == {("role_clarity",), ("confidence_2",)}
    rc = got[("role_clarity",)]
    assert (rc.mean_before, rc.mean_after, rc.pct_increase, rc.top_box_before,
            rc.top_box_after) == (2.5, 3.0, 20.0, 50.0, 75.0)
    c2 = got[("confidence_2",)]
    assert (c2.mean_before, c2.mean_after, c2.pct_increase, c2.top_box_before,
            c2.top_box_after) == (3.0, 3.0, 0.0, 100.0, 50.0)


def test_confidence(r):
    t = V.confidence_target(V.pooled_construct_scores(r)).first()
    assert t.target == 3.0
    a = V.confidence_attainment(r).first()
    assert (a.target, a.pct_meeting) == (3.0, 50.0)
    assert V.rating_improvement_rate(V.rating_pairs(r)).first().pct_improved == 75.0
    assert V.mean_construct_change(V.construct_change(r)).first().mean_change == 1.0


def test_questions_and_mastery(r):
    gaps = [(row.question, row.pct_correct)
            for row in D.knowledge_gaps(D.question_accuracy(r)).orderBy("rank").collect()]
    assert gaps == [(Q3, 40.0), (Q5, 60.0)]
    ext = by(D.test_extremes(D.test_question_accuracy(r)), "timepoint")
    post, pre = ext[("post",)], ext[("pre",)]
    assert (post.hardest_question, post.hardest_pct, post.easiest_question,
            post.easiest_pct) == (Q5, 50.0, Q3, 66.67)
    assert (pre.hardest_question, pre.hardest_pct, pre.easiest_question,
            pre.easiest_pct) == (Q3, 0.0, Q5, 66.67)
    assert pre.hardest_text == f'"{Q3}" (0.00%)'
    m = by(D.topic_mastery(r), "topic")
    assert m[("FIPS‑199",)].pct_meeting == 0.0
    assert m[("RMF Roles",)].pct_meeting == 33.33
