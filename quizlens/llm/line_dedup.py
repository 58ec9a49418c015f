"""Remove passages that several documents share.

A passage is a run of whole lines: two or more with at least 100 characters together, or one
line of more than 50 words.  Every passage is covered by the shortest ones inside it, those
that would be too short without their first or last line.  So only these are compared, at
each line of a text, and no longer passage is missed wherever it stands.  Passages found in
more than one document stay only in the document with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import let, n_words, stored, whole

#: Lines together are a passage from this many code points, line ends between them included.
LEAST_CHARS = 100
#: A single line is a passage if it has more words.
LINE_WORDS = 50


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _span(sizes: Column, at: Column, step: int) -> Column:
    """``lines`` and ``size`` of the shortest run from line ``at`` on, or back, that is long enough.

    ``size`` is null if the text ends before.  Each line adds at least its line end.
    """
    def longer(run: Column, k: Column) -> Column:
        return F.when(run["size"] >= LEAST_CHARS, run).otherwise(F.struct(
            (run["lines"] + 1).alias("lines"), (run["size"] + 1 + F.get(sizes, at + step * k)).alias("size")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(LEAST_CHARS)),
                       F.struct(F.lit(0).alias("lines"), F.lit(-1).alias("size")), longer)


def shortest_passages(text: Column) -> Column:
    """The text's shortest passages as ``start`` (line number from 0), ``lines`` (their count) and ``digest``.

    Equal digests, SHA-256 of the lines' own, stand for equal bytes.
    """
    def part(start: Column, lines: Column) -> Column:
        return F.struct(start.cast("int").alias("start"), lines.cast("int").alias("lines"))

    def ending(sizes: Column, i: Column) -> Column:
        """Passages of two lines that end with line ``i``, or longer ones if these two are too short."""
        on, back = _span(sizes, i - 1, 1), _span(sizes, i, -1)
        return (F.when(i == 0, F.array().cast("array<struct<start:int,lines:int>>"))
                .when(F.get(sizes, i - 1) + 1 + F.get(sizes, i) >= LEAST_CHARS, F.array(part(i - 1, F.lit(2))))
                .otherwise(F.array_compact(F.array(
                    let(on, lambda s: F.when(s["size"] >= LEAST_CHARS, part(i - 1, s["lines"]))),
                    let(back, lambda s: F.when(s["size"] >= LEAST_CHARS, part(i - s["lines"] + 1, s["lines"])))))))

    def parts(lines: Column) -> Column:
        several = let(F.transform(lines, lambda x: F.char_length(x)), lambda sizes: F.flatten(
            F.transform(sizes, lambda _, i: ending(sizes, i))))
        single = F.filter(F.transform(lines, lambda x, i: F.when(
            (F.char_length(x) > 2 * LINE_WORDS) & (n_words(x) > LINE_WORDS), part(i, F.lit(1)))), lambda p: p.isNotNull())
        return F.array_distinct(F.concat(several, single))

    def digested(lines: Column) -> Column:
        return let(F.transform(lines, lambda x: F.sha2(x, 256)), lambda own: F.transform(parts(lines), lambda p: F.struct(
            p["start"].alias("start"), p["lines"].alias("lines"),
            F.unhex(F.sha2(F.array_join(F.slice(own, p["start"] + 1, p["lines"]), ""), 256)).alias("digest"))))

    return let(_lines(text), digested)


def remove_repeated_passages(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without the passages that a document with a smaller id also has.

    Returns ``doc`` (a struct of all columns as they were), ``text`` (what remains) and
    ``n_removed`` (lines taken out) for every row of ``docs``.  Every line taken out stays in
    a document with a smaller id.  Repeats inside the keeping document stay.  Rows with equal
    id and text are treated as one document; documents without an id keep only what no
    document with one has.  A null text gives an empty one.
    """
    text = whole(F.col(text_column))
    found = stored(docs.select(F.col(id_column).alias("from_id"), F.xxhash64(text).alias("from_content"),
                               F.explode(shortest_passages(text)).alias("p"))
                   .select("from_id", "from_content", "p.*"), "passages")
    repeated = stored(found.groupBy("digest").agg(F.min("from_id").alias("keeper"), F.max("from_id").alias("last"),
                                                  F.bool_or(F.col("from_id").isNull()).alias("unnamed"))
                      .where("keeper != last OR (unnamed AND keeper IS NOT NULL)").select("digest", "keeper"),
                      "repeated-passages")
    surplus = (found.join(repeated, "digest").where(~F.col("from_id").eqNullSafe(F.col("keeper")))
               .select("from_id", "from_content", F.struct("start", "lines").alias("part"))
               .groupBy("from_id", "from_content").agg(F.collect_set("part").alias("parts")))
    gone = F.array_distinct(F.flatten(F.transform("parts", lambda p: F.sequence(p["start"], p["start"] + p["lines"] - 1))))
    surplus = surplus.select("from_id", "from_content", gone.alias("gone"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), text.alias("text"),
                       F.xxhash64(text).alias("content"))

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    return (rows.join(surplus, F.col("id").eqNullSafe(F.col("from_id")) & (F.col("content") == F.col("from_content")), "left")
            .select("doc", F.when(F.col("gone").isNull(), F.col("text")).otherwise(let(_lines(F.col("text")), rest)).alias("text"),
                    F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed")))
