"""Schemas of the raw export layouts and of the typed response table."""

from __future__ import annotations

from pyspark.sql import types as T

# Typed response table: one row per response, repeats kept, no key.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("player", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("experience", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("session_name", T.StringType()),
    T.StructField("timepoint", T.StringType()),
    T.StructField("question_number", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("is_correct", T.BooleanType()),
    T.StructField("points", T.DoubleType()),
    T.StructField("total_points", T.DoubleType()),
    T.StructField("answer_time_sec", T.DoubleType()),
    T.StructField("answer", T.StringType()),
    T.StructField("likert_score", T.IntegerType()),
    T.StructField("intended_application", T.StringType()),
    T.StructField("feedback", T.StringType()),
    T.StructField("planned_change", T.StringType()),
])
RESPONSE_COLUMNS = tuple(f.name for f in RESPONSE_SCHEMA.fields)

# Raw sheet columns (snake_case names of the export headers), all strings.
RAW_TEXT_COLUMNS = (
    "player", "role", "team", "rmf_experience", "question_number", "question",
    "correct_incorrect", "score_points", "current_total_score_points",
    "answer_time_seconds", "answer", "intended_application", "open_text_feedback",
    "planned_change",
)
RAW_KEY_COLUMNS = ("file_name", "row_no", "exported_at")
RAW_COLUMNS = RAW_KEY_COLUMNS + RAW_TEXT_COLUMNS

# Raw columns without which no report can be computed.
REQUIRED_RAW_COLUMNS = (
    "player", "question", "current_total_score_points", "answer_time_seconds",
)

# Export sheet header -> raw column name; other headers are ignored.
HEADER_TO_COLUMN: tuple[tuple[str, str], ...] = (
    ("Player", "player"),
    ("Role", "role"),
    ("Team", "team"),
    ("RMF Experience", "rmf_experience"),
    ("Question Number", "question_number"),
    ("Question", "question"),
    ("Correct / Incorrect", "correct_incorrect"),
    ("Score (points)", "score_points"),
    ("Current Total Score (points)", "current_total_score_points"),
    ("Answer Time (seconds)", "answer_time_seconds"),
    ("Answer", "answer"),
    ("Intended Application", "intended_application"),
    ("Open Text Feedback", "open_text_feedback"),
    ("Planned Change", "planned_change"),
)
VERDICT_HEADER = "Correct / Incorrect"

# Attempt and participant keys.
ATTEMPT_KEYS = ("player", "session", "session_name", "timepoint")
PARTICIPANT_KEYS = ("player", "session", "session_name")
TIMEPOINTS = ("pre", "post")

# Wide summary: measures pivoted to `{measure}_{timepoint}`, `_post` before `_pre`.
WIDE_MEASURES = (
    "avg_answer_time_sec", "final_score", "num_correct", "pct_correct", "total_questions",
)
