"""Look up rows in another table by a key that a few values may dominate, or that few rows share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in this many is common, so there are fewer common keys than this.
COMMON_SHARE = 1000
#: Bits that hashes are noted in, which makes a table of at most half a million rows.
MARKS = 2**25


def mark_known(rows: DataFrame, name: str, key: Column, known: DataFrame) -> DataFrame:
    """``rows`` with the flag ``name``, which is false only where the hash ``key`` isn't in ``known``.

    ``known`` has one column of such hashes.  Each sets one of a fixed number of bits, and
    these are sent to the rows, which stay where they are.  So a few rows can be picked out
    for a join without shuffling all.  The more hashes are known, the more flags are true by
    chance; the join has to decide.
    """
    bit = F.col("_place").bitwiseAND(F.lit(63)).cast("int")
    places = known.toDF("_place").select(F.col("_place").bitwiseAND(F.lit(MARKS - 1)).alias("_place"))
    words = (places.where("_place IS NOT NULL").groupBy(F.shiftright("_place", 6).alias("_word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits")))
    placed = rows.withColumn("_place", key.bitwiseAND(F.lit(MARKS - 1))).withColumn("_word", F.shiftright("_place", 6))
    return (placed.join(F.broadcast(words), "_word", "left")
            .select(*[F.col(c) for c in rows.columns], F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)).alias(name)))


def look_up(rows: DataFrame, table: DataFrame, key: str, spread: tuple[str, ...] = ("file_name", "row_no"),
            growing: bool = False, counted: DataFrame | None = None) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has each ``key`` once; the other columns must differ.

    Rows with a common key, such as a nickname that many people share, stay where they are: the
    few common keys are sent to them.  Only the others are shuffled by their key, and rows
    without one are dealt out by the ``spread`` columns.  Only the key column is read to find
    the common ones.

    ``growing`` says that ``table`` grows with ``rows`` but stays much smaller.  Each task then
    holds its part of the table in memory instead of sorting its part of the rows.  ``counted``
    may pass what ``rows`` were before other lookups, which then aren't repeated to count keys.
    """
    counts = (rows if counted is None else counted).groupBy(key).agg(F.count("*").alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    common = (counts.join(F.broadcast(total), F.col("_rows") * COMMON_SHARE > F.col("_total"))
              .select(F.col(key).alias("_common")))
    columns = [c for c in table.columns if c != key]
    near = (table.join(F.broadcast(common), F.col(key) == F.col("_common"))
            .select("_common", F.struct(*columns).alias("_near")))
    far = table.select(F.col(key).alias("_rare"), F.lit(0).alias("_place"), F.struct(*columns).alias("_far"))
    if growing:
        far = far.hint("shuffle_hash")
    shuffled = F.col("_common").isNull() & F.col(key).isNotNull()
    placed = (rows.join(F.broadcast(near), F.col(key) == F.col("_common"), "left")
              .withColumn("_rare", F.when(shuffled, F.col(key)))
              .withColumn("_place", F.when(shuffled, 0).otherwise(1 + F.pmod(F.xxhash64(*spread), F.lit(COMMON_SHARE)).cast("int"))))
    found = F.coalesce("_near", "_far")
    return (placed.join(far, ["_rare", "_place"], "left")
            .select(*[F.col(c) for c in rows.columns], *[found[c].alias(c) for c in columns]))
