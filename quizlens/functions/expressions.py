"""Scalar column expressions.

Each function returns a native Spark ``Column`` so that it runs inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quizlens import config

ColumnOrName = Column | str

# A decimal number as text: optional sign, digits with an optional fraction or a
# leading point, optional exponent, surrounding ASCII white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# White space in the Unicode sense plus the ASCII separators U+001C..U+001F.
WHITE_SPACE_CLASS = r"\s\x{1C}-\x{1F}"
# Everything that is not a letter, number, underscore or white space.
PUNCTUATION = r"(?U)[^\p{L}\p{N}_" + WHITE_SPACE_CLASS + "]+"
WHITE_SPACE_RUN = r"(?U)[" + WHITE_SPACE_CLASS + "]+"
NON_BLANK = r"(?U)[^" + WHITE_SPACE_CLASS + "]"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: ColumnOrName) -> Column:
    """Two-decimal rounding, ties to even on the scaled value, never -0."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def safe_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """100 * numerator / denominator, null when the denominator is 0 or null."""
    return F.try_divide(F.lit(100.0) * _col(numerator).cast("double"),
                        _col(denominator).cast("double"))


def ceil_to_step(c: ColumnOrName, step: float = config.CONFIDENCE_STEP) -> Column:
    """Round up to the next multiple of ``step``; an exact multiple stays."""
    return F.ceil(_col(c) / F.lit(step)).cast("double") * F.lit(float(step))


def keyword_match(c: ColumnOrName, keywords: Iterable[str], lowered: bool = False) -> Column:
    """True if the text contains any keyword literally, ignoring case; null gives false.

    ``lowered`` says the column is already lower-cased (computed once upstream).
    """
    low = _col(c) if lowered else F.lower(_col(c))
    hits = [low.contains(F.lit(k.lower())) for k in keywords]
    if not hits:
        return F.lit(False)
    expr = hits[0]
    for h in hits[1:]:
        expr = expr | h
    return F.coalesce(expr, F.lit(False))


def keyword_group_count(c: ColumnOrName, groups: Sequence[Iterable[str]]) -> Column:
    """Number of keyword groups with at least one hit (0 for a null text)."""
    total = F.lit(0)
    for g in groups:
        total = total + keyword_match(c, g).cast("int")
    return total


def classify_topic(c: ColumnOrName,
                   rules: Sequence[tuple[str, str]] = config.TOPIC_RULES,
                   default: str = config.DEFAULT_TOPIC, lowered: bool = False) -> Column:
    """First rule whose key is contained in the lower-cased text; else the default.

    ``lowered`` says the column is already lower-cased.
    """
    low = _col(c) if lowered else F.lower(_col(c))
    expr = None
    for key, topic in rules:
        cond = F.coalesce(low.contains(F.lit(key.lower())), F.lit(False))
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def correctness_flag(verdict: ColumnOrName, has_verdict: Column | bool = True) -> Column:
    """Lower-cased, untrimmed verdict equals 'correct'; null verdict is false.

    Rows from an export without a verdict column get null.
    """
    flag = F.coalesce(F.lower(_col(verdict)) == F.lit("correct"), F.lit(False))
    hv = has_verdict if isinstance(has_verdict, Column) else F.lit(bool(has_verdict))
    return F.when(hv, flag).otherwise(F.lit(None).cast("boolean"))


def parse_decimal(c: ColumnOrName) -> Column:
    """Text read as a decimal number; junk, NaN and infinities become null."""
    text = _col(c)
    value = F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    return F.when(F.abs(value) <= F.lit(sys.float_info.max), value)


def question_number(c: ColumnOrName) -> Column:
    """Value of the first run of ASCII digits, null when there is none."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(digits != F.lit(""), digits.try_cast("long"))


def likert_encode(c: ColumnOrName,
                  scale: Sequence[tuple[str, int]] = config.LIKERT_SCALE, lowered: bool = False) -> Column:
    """Whole-answer lookup, ignoring case but not spaces; anything else is null.

    ``lowered`` says the column is already lower-cased.
    """
    low = _col(c) if lowered else F.lower(_col(c))
    expr = None
    for label, score in scale:
        cond = low == F.lit(label)
        expr = (F.when(cond, F.lit(score)) if expr is None
                else expr.when(cond, F.lit(score)))
    return expr.cast("int")


def non_blank(c: ColumnOrName) -> Column:
    """True if the text holds a character that is not (Unicode) white space."""
    return _col(c).rlike(NON_BLANK)


def pseudonym(c: ColumnOrName, salt: str = "", length: int = 10) -> Column:
    """First ``length`` hex digits of SHA-256(salt + value); null stays null."""
    return F.substring(F.sha2(F.concat(F.lit(salt), _col(c)), 256), 1, length)


def tokenize(c: ColumnOrName, stop_words: Iterable[str] = config.STOP_WORDS) -> Column:
    """Lower-case, delete punctuation, split on white space, drop empties and stop words."""
    stops = list(stop_words)
    cleaned = F.regexp_replace(F.lower(_col(c)), PUNCTUATION, "")
    parts = F.split(cleaned, WHITE_SPACE_RUN)
    return F.filter(parts, lambda w: (w != F.lit("")) & ~w.isin(stops))


def timepoint_from_name(name: ColumnOrName) -> Column:
    """'pre' if the lower-cased name contains 'pre', else 'post' if it contains 'post'."""
    low = F.lower(_col(name))
    return (F.when(low.contains("pre"), F.lit("pre"))
            .when(low.contains("post"), F.lit("post")))


def session_from_name(name: ColumnOrName, pattern: str = config.SESSION_PATTERN) -> Column:
    """First capture of the session pattern in the lower-cased name, null if absent."""
    s = F.regexp_extract(F.lower(_col(name)), pattern, 1)
    return F.when(s != F.lit(""), s)
