"""From raw export rows to the typed response table, and simple row selections.

The typed table (called R in the docs) has one row per response, repeats kept.
Typing is one projection of native expressions per input, so it fuses into
the scan stage of every downstream job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens import config
from quizlens.functions import expressions as X
from quizlens.schema import RAW_COLUMNS, RESPONSE_SCHEMA, REQUIRED_RAW_COLUMNS

SOURCE_QUIZ = "quiz_sheets"
SOURCE_SURVEY = "survey_sheets"

UNION_COLUMNS = (
    "source", "file_name", "row_no", "exported_at", "player", "role", "team",
    "rmf_experience", "question_number", "question", "correct_incorrect", "score_points",
    "current_total_score_points", "answer_time_seconds", "answer", "intended_application",
    "open_text_feedback", "planned_change",
)


def _raw(df: DataFrame, name: str, dtype: str = "string") -> Column:
    """A raw column, or a typed null when this export layout lacks it."""
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def tagged_session(file_name: Column, session: Column | None = None) -> tuple[Column, Column, Column]:
    """(session, session_name, timepoint) of an export file name.

    ``session`` may pass the name's session, if it is already known.  A name
    without a session or a timepoint fails the job with an error that names
    the file.
    """
    tp = X.timepoint_from_name(file_name)
    sess = X.session_from_name(file_name) if session is None else session
    failure = F.raise_error(F.concat(
        F.lit("cannot derive session and timepoint from export file name: "), file_name))
    tp = F.when(tp.isNull() | sess.isNull(), failure).otherwise(tp)
    session_name = F.concat(F.lit(config.SESSION_LABEL_PREFIX), sess)
    return sess, session_name, tp


def tag_from_filename(df: DataFrame, col: str = "file_name") -> DataFrame:
    """Add session, session_name and timepoint derived from the file name column."""
    sess, name, tp = tagged_session(F.col(col))
    return (df.withColumn("session", sess)
            .withColumn("session_name", name)
            .withColumn("timepoint", tp))


def file_tags(*raw_frames: DataFrame) -> DataFrame:
    """One row per distinct export file name with its session and timepoint."""
    names = None
    for df in raw_frames:
        part = df.select("file_name")
        names = part if names is None else names.unionByName(part)
    return tag_from_filename(names.distinct()).select(
        "file_name", "session", "session_name", "timepoint")


def union_exports(quiz: DataFrame, survey: DataFrame) -> DataFrame:
    """Bag union of both raw layouts by column name, tagged with the source table."""
    q = quiz.withColumn("source", F.lit(SOURCE_QUIZ))
    s = survey.withColumn("source", F.lit(SOURCE_SURVEY))
    both = q.unionByName(s, allowMissingColumns=True)
    cols = [F.col(c) if c in both.columns else F.lit(None).cast("string").alias(c)
            for c in UNION_COLUMNS]
    return both.select(*cols)


def check_required_columns(*raw_frames: DataFrame,
                           required: Sequence[str] = REQUIRED_RAW_COLUMNS) -> None:
    """Fail unless every required raw column exists in at least one input."""
    present = set()
    for df in raw_frames:
        present.update(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"required response columns missing from every input: {missing}")


def conform_raw(raw: DataFrame, has_verdict: Column | bool | None = None,
                keep_raw_flag: bool = False) -> DataFrame:
    """Type one raw export layout into the response schema.

    ``has_verdict`` tells whether the rows come from an export with a verdict
    column; by default it is read from this layout's schema.  Rows without one
    get a null correct flag, unlike a blank verdict, which counts as wrong.
    """
    if has_verdict is None:
        has_verdict = "correct_incorrect" in raw.columns
    verdict = _raw(raw, "correct_incorrect")
    answer = _raw(raw, "answer")
    question = _raw(raw, "question")
    file_name = F.col("file_name")
    # Read several times below, so worked out once per row in a projection of their own.
    once = {"_session": X.session_from_name(file_name), "_low_question": F.lower(question), "_low_answer": F.lower(answer)}
    sess, session_name, tp = tagged_session(file_name, F.col("_session"))
    likert = X.likert_encode("_low_answer", lowered=True)
    raw_flag = X.correctness_flag(verdict, has_verdict)
    cols = {
        "file_name": file_name,
        "row_no": _raw(raw, "row_no", "bigint"),
        "exported_at": _raw(raw, "exported_at", "timestamp"),
        "player": _raw(raw, "player"),
        "role": _raw(raw, "role"),
        "team": _raw(raw, "team"),
        "experience": _raw(raw, "rmf_experience"),
        "session": sess,
        "session_name": session_name,
        "timepoint": tp,
        "question_number": X.question_number(_raw(raw, "question_number")),
        "topic": X.classify_topic("_low_question", lowered=True),
        "question": question,
        "verdict": verdict,
        "is_correct": F.when(likert.isNull(), raw_flag),
        "points": X.parse_decimal(_raw(raw, "score_points")),
        "total_points": X.parse_decimal(_raw(raw, "current_total_score_points")),
        "answer_time_sec": X.parse_decimal(_raw(raw, "answer_time_seconds")),
        "answer": answer,
        "likert_score": likert,
        "intended_application": _raw(raw, "intended_application"),
        "feedback": _raw(raw, "open_text_feedback"),
        "planned_change": _raw(raw, "planned_change"),
    }
    out = [cols[f.name].cast(f.dataType).alias(f.name) for f in RESPONSE_SCHEMA.fields]
    if keep_raw_flag:
        out.append(raw_flag.alias("is_correct_raw"))
    return raw.withColumns(once).select(*out)


def conform_responses(*raw_frames: DataFrame, keep_raw_flag: bool = False) -> DataFrame:
    """Typed response table over any number of raw export layouts, repeats kept."""
    result = None
    for raw in raw_frames:
        typed = conform_raw(raw, keep_raw_flag=keep_raw_flag)
        result = typed if result is None else result.unionByName(typed)
    return result


def correctness_flags(quiz: DataFrame, survey: DataFrame) -> DataFrame:
    """Three-valued correct flag per raw row, before Likert masking."""
    def part(df, source):
        return df.select(
            F.lit(source).alias("source"), "file_name", "row_no",
            _raw(df, "correct_incorrect").alias("verdict"),
            X.correctness_flag(_raw(df, "correct_incorrect"),
                               "correct_incorrect" in df.columns).alias("is_correct"))
    return part(quiz, SOURCE_QUIZ).unionByName(part(survey, SOURCE_SURVEY))


def coerce_numeric(quiz: DataFrame, survey: DataFrame) -> DataFrame:
    """Points, running total and answer time of every raw row as numbers."""
    def part(df):
        return df.select(
            "file_name", "row_no",
            X.parse_decimal(_raw(df, "score_points")).alias("points"),
            X.parse_decimal(_raw(df, "current_total_score_points")).alias("total_points"),
            X.parse_decimal(_raw(df, "answer_time_seconds")).alias("answer_time_sec"))
    return part(quiz).unionByName(part(survey))


def _distinct_values(frames: Iterable[DataFrame], col: str) -> DataFrame:
    out = None
    for df in frames:
        part = df.select(_raw(df, col).alias(col))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def question_numbers(quiz: DataFrame, survey: DataFrame) -> DataFrame:
    """Each distinct raw question-number label with its parsed number."""
    labels = _distinct_values([quiz, survey], "question_number")
    return labels.select(F.col("question_number").alias("label"),
                         X.question_number("question_number").alias("number"))


def likert_answers(quiz: DataFrame, survey: DataFrame) -> DataFrame:
    """Each distinct answer text with its agreement score."""
    answers = _distinct_values([quiz, survey], "answer")
    return answers.select("answer", X.likert_encode("answer").alias("likert_score"))


def question_topics(quiz: DataFrame, survey: DataFrame,
                    rules: Sequence[tuple[str, str]] = config.TOPIC_RULES,
                    default: str = config.DEFAULT_TOPIC) -> DataFrame:
    """Each distinct question text (null included) with its topic."""
    questions = _distinct_values([quiz, survey], "question")
    return questions.select("question",
                            X.classify_topic("question", rules, default).alias("topic"))


def player_pseudonyms(quiz: DataFrame, survey: DataFrame, salt: str = "",
                      length: int = 10) -> DataFrame:
    """Each distinct player value (null included) with its one-way pseudonym."""
    players = _distinct_values([quiz, survey], "player")
    return players.select("player", X.pseudonym("player", salt, length).alias("pseudonym"))


def pseudonymize(r: DataFrame, col: str = "player", salt: str = "",
                 length: int = 10) -> DataFrame:
    """Replace an identifier column in place by its pseudonym."""
    return r.withColumn(col, X.pseudonym(col, salt, length))


def mask_survey_rows(r_with_raw_flag: DataFrame) -> DataFrame:
    """Correct flag before and after blanking it on Likert-labelled answers."""
    return r_with_raw_flag.select(
        "file_name", "row_no", "question", "answer", "likert_score", "is_correct_raw",
        F.when(F.col("likert_score").isNull(), F.col("is_correct_raw")).alias("is_correct"))


def keyword_matches(r: DataFrame,
                    keywords: Iterable[str] = config.ROLE_CLARITY.keywords) -> DataFrame:
    """Per response: does the question contain any keyword (literal, any case)?"""
    return r.select("file_name", "row_no", "question",
                    X.keyword_match("question", keywords).alias("matched"))


def keyword_group_matches(r: DataFrame,
                          groups: Sequence[Iterable[str]] = tuple(
                              g.keywords for g in config.CONFIDENCE_GROUPS)) -> DataFrame:
    """Per response: matched any group, and how many groups were hit."""
    n = X.keyword_group_count("question", groups)
    return r.select("file_name", "row_no", "question", (n > 0).alias("matched"),
                    n.cast("int").alias("n_groups"))


def knowledge_rows(r: DataFrame) -> DataFrame:
    """Responses that count as quiz answers (non-null correct flag)."""
    return r.filter(F.col("is_correct").isNotNull())


def likert_rows(r: DataFrame) -> DataFrame:
    """Responses that count as survey ratings (non-null Likert score)."""
    return r.filter(F.col("likert_score").isNotNull())


def timepoint_slice(r: DataFrame, timepoint: str = "post") -> DataFrame:
    """Responses of one timepoint."""
    return r.filter(F.col("timepoint") == F.lit(timepoint))


__all__ = [
    "RAW_COLUMNS", "check_required_columns", "coerce_numeric", "conform_raw",
    "conform_responses", "correctness_flags", "file_tags", "keyword_group_matches",
    "keyword_matches", "knowledge_rows", "likert_answers", "likert_rows",
    "mask_survey_rows", "player_pseudonyms", "pseudonymize", "question_numbers",
    "question_topics", "tag_from_filename", "tagged_session", "timepoint_slice",
    "union_exports",
]
