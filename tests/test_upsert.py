"""The stored wide summary: overlapping, repeated and interrupted merges."""

from quizlens.operators import responses as R
from quizlens.operators import scores as S
from quizlens.plans import upsert as U
from tests.rows import quiz_table, survey_table


def batch(spark, session, players, points):
    # Made-up survey rows of one session, before and after training.
    return survey_table(spark, [
        dict(file_name=f"RMF{session}_{when}_Kahoot.xlsx", player=p, question="q",
             current_total_score_points=str(points + k + bonus))
        for when, bonus in (("Pre", 0), ("Post", 5)) for k, p in enumerate(players)])


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*S.WIDE_REPORT_COLUMNS).collect()), key=str)


def full_report(*batches):
    every = batches[0]
    for b in batches[1:]:
        every = every.unionByName(b)
    return rows_of(S.wide_report(S.attempt_summary(R.conform_responses(every))))


def test_overlapping_merges_keep_both_batches(spark, scratch, monkeypatch):
    first, second, third = batch(spark, "01", "abc", 10), batch(spark, "01", "cde", 20), batch(spark, "02", "ab", 30)
    store, quiz = f"{scratch}/wide", quiz_table(spark, [])
    U.merge_wide_summary(spark, store, "first", quiz, first)
    # While "second" writes its version, "third" is merged from start to end.
    commit, inner = U.write_marker, []

    def interrupted(session, folder):
        if not inner:
            inner.append(True)
            inner.append(rows_of(U.merge_wide_summary(spark, store, "third", quiz, third)))
        commit(session, folder)

    monkeypatch.setattr(U, "write_marker", interrupted)
    result = U.merge_wide_summary(spark, store, "second", quiz, second)
    wanted = full_report(first, second, third)
    assert inner[1] == rows_of(result) == rows_of(U.read_wide(spark, store)) == wanted


def test_repeated_and_interrupted_merges(spark, scratch):
    first, second = batch(spark, "01", "abc", 10), batch(spark, "03", "ax", 20)
    store, quiz = f"{scratch}/wide", quiz_table(spark, [])
    U.add_batch(spark, store, "first", quiz, first)  # stopped before it made a version
    result = U.merge_wide_summary(spark, store, "second", quiz, second)
    assert rows_of(result) == full_report(first, second)
    version = U.current_store_version(spark, store)
    U.merge_wide_summary(spark, store, "first", quiz, first)
    assert U.current_store_version(spark, store) == version
    U.merge_wide_summary(spark, store, "nothing", quiz, first.limit(0))
    assert rows_of(U.read_wide(spark, store)) == full_report(first, second)
