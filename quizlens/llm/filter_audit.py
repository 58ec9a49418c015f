"""How quality filters overlap: what each removes in every possible order of the filters.

A document that survives some filters but not others is summed up in one 32-bit word: bit S
tells whether it survives the set S of filters, where filter k is bit k of S.  Counting each
bit over all documents gives the survivors of every set of filters, and with them the effect
of any filter at any step of any order.  Only these words are counted, in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import let, stored, whole, words

#: Filters in a word: 2 to the power of 5 sets of filters fill 32 bits.
FILTERS = 5
_SETS = 1 << FILTERS
_COUNTS = [f"{group}_{s}" for group in ("all", "good", "toxic") for s in range(_SETS)]


def survival_word(fails: list[Column]) -> Column:
    """The word of a document, given which of the five filters it fails."""
    without = [sum(1 << s for s in range(_SETS) if not s >> k & 1) for k in range(FILTERS)]
    masks = [F.when(f, F.lit(w)).otherwise(F.lit(2 ** 32 - 1)) for f, w in zip(fails, without, strict=True)]
    return reduce(lambda a, b: a.bitwiseAND(b), masks)


def positional_popcounts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    A carry-save adder turns three words of equal weight into one of that weight and one of
    twice the weight, for all 32 positions at once, until at most two of each weight remain.
    """
    total, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) >= 3:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate([a ^ b ^ c, words[3 * n:]])
        total += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return total


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and part, the survivors of every set: all documents, good ones, toxic ones."""
    for batch in batches:
        part = batch.column("part").dictionary_encode()
        word = batch.column("word").to_numpy().astype(np.uint32)
        groups = [np.ones(len(word), bool), *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic"))]
        order = np.argsort(part.indices.to_numpy(), kind="stable")
        ends = np.cumsum(np.bincount(part.indices.to_numpy(), minlength=len(part.dictionary)))
        counts = [np.concatenate([positional_popcounts(word[own[g[own]]]) for g in groups])
                  for own in np.split(order, ends[:-1]) if len(own)]
        columns = np.array(counts, np.int64).reshape(-1, len(_COUNTS)).T
        yield pa.RecordBatch.from_arrays([part.dictionary, *map(pa.array, columns)], ["part", *_COUNTS])


def _report(survivors: DataFrame, letters: str) -> DataFrame:
    """Per part, one row for each order of the filters and each of its steps."""
    def count(group: str, chosen: Column) -> Column:
        return F.get(group, chosen.cast("int"))

    def bit(letter: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1), F.call_function("instr", F.lit(letters), letter) - 1)

    def shapley(k: int) -> Column:
        terms = []
        for s in range(_SETS):
            if not s >> k & 1:
                before = s.bit_count()
                orders = factorial(before) * factorial(FILTERS - 1 - before)
                terms.append((F.get("all", F.lit(s)) - F.get("all", F.lit(s | 1 << k))) * orders)
        return reduce(lambda a, b: a + b, terms)

    everything = F.lit(_SETS - 1)
    steps = (survivors.withColumn("shares", F.array(*map(shapley, range(FILTERS))))
             .withColumn("filter_order", F.explode(F.array(*[F.lit("".join(p)) for p in permutations(letters)])))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(FILTERS))))
             .withColumn("own", bit(F.substring("filter_order", F.col("step"), F.lit(1))))
             .withColumn("before", F.aggregate(F.sequence(F.lit(1), F.lit(FILTERS)), F.lit(0), lambda a, i: F.when(
                 i < F.col("step"), a + bit(F.substring("filter_order", i, F.lit(1)))).otherwise(a))))
    own, before = F.col("own"), F.col("before")
    after = before + own

    def lost(group: str) -> Column:
        return count(group, before) - count(group, after)

    letter = F.call_function("instr", F.lit(letters), F.substring("filter_order", F.col("step"), F.lit(1)))
    return steps.select(
        "part", "filter_order", "step", count("all", after).alias("kept"), lost("all").alias("removed"),
        (count("all", F.lit(0)) - count("all", own) - lost("all")).alias("redundant"),
        (count("all", everything - own) - count("all", everything)).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
        F.get("shares", letter - 1).alias("shapley"))


def audit_filters(marked: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each of five filters removes, for all 120 orders of them.

    ``marked`` has one row per document: ``part``, ``good`` and ``toxic`` (booleans), and one
    boolean column per letter, true if the document fails that filter.  Nulls count as false,
    a null part as an empty one.  Returns per part, order and step the documents ``kept``
    after the step and ``removed`` by it; ``redundant`` ones fail its filter but were removed
    before; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are the
    good and toxic ones among the removed; ``shapley`` is what the filter removes in all 120
    orders together.  An empty table gives an empty one.
    """
    fails = [F.coalesce(F.col(c), F.lit(False)) for c in letters]
    words = marked.select(F.coalesce("part", F.lit("")).alias("part"), survival_word(fails).alias("word"),
                          *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    counted = (words.mapInArrow(_survivors, "part string, " + ", ".join(f"{c} long" for c in _COUNTS))
               .groupBy("part").agg(*[F.sum(c).alias(c) for c in _COUNTS]))
    groups = [F.array(*_COUNTS[k * _SETS:(k + 1) * _SETS]).alias(g) for k, g in enumerate(("all", "good", "toxic"))]
    return _report(stored(counted.select("part", *groups), "filter-survivors"), letters)


def mark_documents(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   part_column: str = "lang") -> DataFrame:
    """The filters that each document fails, with its part and labels.

    A: under 200 words.  B: fewer than half as many different words as words.  C: more than
    3 % capital letters A-Z.  D: holds any of ``#$%&*|``.  E: equals the text of a document
    with a smaller id.

    A null text counts as empty.  Rows that repeat id and text are no copies of each other;
    a row without an id is no copy.  ``labels`` holds ``quality`` and ``toxic`` per id; if an
    id has several rows, one with a 1 decides.  No text leaves its row: documents are
    compared by SHA-256 and joined by id.
    """
    text = whole(F.col(text_column))
    sizes = let(words(text), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("different")))
    read = docs.select(F.col(id_column).alias("id"), F.col(part_column).cast("string").alias("part"), text.alias("text"),
                       sizes.alias("w"))
    marks = stored(read.select(
        "id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), (F.col("w.n") < 200).alias("A"),
        (100 * F.col("w.different") < 50 * F.col("w.n")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.char_length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D")), "filter-marks")
    # The copies of a common text are spread by their ids; only the first of each text is looked up.
    firsts = marks.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.bool_or(F.col("quality") == 1).alias("good"),
                                                            F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return (marks.join(firsts, ["id", "digest"], "left").join(known, "id", "left")
            .withColumn("E", F.col("id").isNotNull() & F.col("first").isNull())
            .select("id", "part", "good", "toxic", *"ABCDE"))
