"""Licence notices and tags in texts, and how freely they let a text be used.

One automaton finds all notice phrases in the text's words, another all machine-readable
tags.  The licence expression behind a tag, such as ``MIT OR (GPL-2.0 WITH
Classpath-exception-2.0 AND Apache-2.0)``, is parsed and evaluated with two stacks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The basic notice phrases and their labels.
BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: More phrases, which add labels of their own.
MORE = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl", "mozilla public license": "mpl",
    "bsd license": "bsd", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa", "cc0": "cc0",
    "public domain": "public-domain", "all rights reserved": "all-rights-reserved",
}
#: What stands before a licence expression.
TAGS = ("spdx-license-identifier:", "license-expression:", "license:", "licence:")
#: How freely a text under each licence may be used, from 0 (not at all) to 1 (with credit at most).
FREEDOM = {
    "mit": 1.0, "bsd": 1.0, "apache": 1.0, "isc": 1.0, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0, "cc-by": 1.0,
    "mpl": 0.7, "lgpl": 0.7, "cc-by-sa": 0.5, "gpl": 0.5, "agpl": 0.4, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "all-rights-reserved": 0.1,
}
#: Freedom under a licence that isn't listed.
UNKNOWN = 0.1

#: Word signs stay as they are, others become spaces; every byte of a sign outside ASCII is a word sign.
_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_TOKEN = re.compile(r"\s*([()]|[a-z0-9.+:-]+)")
#: What may belong to an expression: the rest of the line, up to a quote, a list sign or the end of a comment.
_LINE = re.compile(r"(?:[^\n\"'<>,;*-]|-(?!->)|\*(?!/))*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class Terms(NamedTuple):
    """What a licence expression comes to: its labels and how freely the text may be used."""

    labels: frozenset[str]
    freedom: float


def _label(name: str) -> str:
    """The licence family that an identifier belongs to, else the identifier: ``gpl`` for ``gpl-3.0-or-later``."""
    known = [k for k in FREEDOM if name == k or name.startswith(k + "-")]
    return max(known, key=len, default=name)


def evaluate(expression: str) -> Terms | None:
    """Labels and freedom of an expression in lower case; none if it isn't well formed or names no known licence.

    Of licences joined by ``or`` the user takes the freest, those joined by ``and`` all bind,
    and an exception (``with``) lifts half of what a licence forbids.  ``with`` binds
    closest, then ``and``.
    """
    values: list[Terms] = []
    waiting: list[str] = []

    def reduce(least: int) -> None:
        while waiting and _PRECEDENCE.get(waiting[-1], 0) >= least:
            right, left, sign = values.pop(), values.pop(), waiting.pop()
            freedom = (max(left.freedom, right.freedom) if sign == "or" else min(left.freedom, right.freedom) if sign == "and"
                       else (1 + left.freedom) / 2)
            values.append(Terms(left.labels | right.labels, freedom))

    at, operand, known = 0, True, False  # operand: a licence or an opening bracket must come next
    while at < len(expression):
        token = _TOKEN.match(expression, at)
        if not token:
            return None
        at, sign = token.end(), token[1]
        if operand:
            if sign == "(":
                waiting.append(sign)
                continue
            if sign == ")" or sign in _PRECEDENCE:
                return None
            label = _label(sign)
            known |= label in FREEDOM
            values.append(Terms(frozenset([label]), FREEDOM.get(label, UNKNOWN)))
            operand = False
        elif sign == ")":
            reduce(1)
            if not waiting:
                return None
            waiting.pop()
        elif sign in _PRECEDENCE:
            reduce(_PRECEDENCE[sign])
            waiting.append(sign)
            operand = True
        else:
            return None
    if operand:
        return None
    reduce(1)
    return values[0] if known and not waiting else None


@lru_cache(maxsize=1)
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in (BASE | MORE).items():
        phrases.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in BASE))
    for tag in TAGS:
        tags.add_word(tag, tag)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def _notices(spaced: str) -> Iterator[tuple[str, int, bool]]:
    """Label, first word and basicness of every notice in words with single spaces around them."""
    at = word = 0
    for end, (size, label, basic) in _automata()[0].iter(spaced):
        start = end - size
        word += spaced.count(" ", at, start) if start >= at else -spaced.count(" ", start, at)
        at = start
        yield label, word, basic


def _tagged(text: str) -> Iterator[tuple[str, Terms]]:
    """Expression and terms behind every tag; a tag without a readable expression is passed over."""
    for end, _ in _automata()[1].iter(text):
        expression = _LINE.match(text, end + 1)[0].strip().rstrip(".")
        if terms := evaluate(expression):
            yield expression, terms


NOTICES = "array<struct<label:string,word:bigint,basic:boolean>>"
EXPRESSIONS = "array<struct<expression:string,labels:array<string>,freedom:double>>"
_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("basic", pa.bool_())]))),
    ("expressions", pa.list_(pa.struct([("expression", pa.string()), ("labels", pa.list_(pa.string())), ("freedom", pa.float64())])))])


def scan(text: bytes) -> tuple[int, list[tuple[str, int, bool]], list[tuple[str, Terms]]]:
    """Number of words, notices and tagged expressions of a text in UTF-8."""
    lower = text.lower()
    words = lower.translate(_WORDS).split()
    spaced = b" ".join([b"", *words, b""]).decode("latin-1")
    return len(words), list(_notices(spaced)), list(_tagged(lower.decode("latin-1")))


def scan_licences(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Licence notices and expressions of every text.

    Returns ``doc`` (a struct of all columns), ``n_words``, ``notices`` (label, number of the
    first word, whether the phrase is a basic one), ``expressions`` (as written, their labels
    and freedom) and ``score``: how freely the text may be used under all it states, from 0
    to 1; 0 if it states nothing.  Words are runs of letters a-z, digits and signs outside
    ASCII, after turning A-Z to lower case.  A null text has no words; repeated rows are
    scanned each; an empty table gives an empty one.
    """
    @F.arrow_udf(f"struct<n_words:bigint,notices:{NOTICES},expressions:{EXPRESSIONS}>")
    def scanned(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()):
            n, notices, expressions = scan(text.as_py() or b"")
            rows.append({"n_words": n, "notices": [{"label": a, "word": b, "basic": c} for a, b, c in notices],
                         "expressions": [{"expression": e, "labels": sorted(t.labels), "freedom": t.freedom} for e, t in expressions]})
        return pa.array(rows, _TYPE)

    freedom = F.create_map(*[F.lit(x) for pair in FREEDOM.items() for x in pair])
    stated = F.concat(F.transform("found.notices", lambda n: freedom[n["label"]]), F.col("found.expressions.freedom"))
    return (docs.select(F.struct("*").alias("doc"), scanned(F.col(text_column)).alias("found"))
            .select("doc", "found.*", F.coalesce(F.array_min(stated), F.lit(0.0)).alias("score")))
