"""Column expressions shared by the operators; all are Spark built-ins."""

from quizlens.functions.expressions import (
    ceil_to_step,
    classify_topic,
    correctness_flag,
    keyword_group_count,
    keyword_match,
    likert_encode,
    non_blank,
    parse_decimal,
    pseudonym,
    question_number,
    round2,
    safe_percent,
    session_from_name,
    timepoint_from_name,
    tokenize,
)

__all__ = [
    "ceil_to_step", "classify_topic", "correctness_flag", "keyword_group_count",
    "keyword_match", "likert_encode", "non_blank", "parse_decimal", "pseudonym",
    "question_number", "round2", "safe_percent", "session_from_name", "timepoint_from_name",
    "tokenize",
]
