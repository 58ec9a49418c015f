"""Mix sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlens.llm.common import n_words, stored, whole

#: Seeds tried for each source; the one whose draw comes nearest to the target is used.
SEEDS = 64


def _draw(key: Column, seed: Column) -> Column:
    """A number from 0 up to 1 that depends on the key and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   max_repeat: float) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn and split
    ``share`` times the total size.  No target exceeds ``max_repeat`` times its source's
    size; what a source can't take is split among the others by weight.  That is one water
    level: sources are passed in the order in which a rising level fills them, and the
    level is what remains after the full ones, for each unit of the remaining weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("turn"))
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    kinds = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes
            .withColumn("turn", F.row_number().over(order))
            .withColumn("weight", F.get(kinds, (F.col("turn") - 1) % len(weights)))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeat)))
            .withColumn("filled", F.sum("cap").over(filling) - F.col("cap"))
            .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - F.col("filled"))
                        / F.sum("weight").over(onward))
            .withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
            .withColumn("level", F.min_by(F.when(~F.col("full"), F.col("level")),
                                          F.when(~F.col("full"), F.col("cap") / F.col("weight"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("cap"))
                    .otherwise(F.col("level") * F.col("weight")).alias("target")))


def plan_mix(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source", weights: tuple[float, ...] = (5, 2, 1),
             share: float = 1.5, max_repeat: float = 2.0) -> DataFrame:
    """How often each document enters the mix.

    Returns one row per document: ``doc`` (a struct of all its columns), ``size`` (its
    words), ``source_size``, ``target`` (both of its source) and ``copies``.  A source's
    rate is target by size.  Each document is taken floor(rate) times, plus once more if a
    hash of its id and text, with its source's seed, falls below the fraction.  Of a few
    seeds, each source uses the one that brings its words nearest to the target.  Reruns
    agree.

    A null text has size 0; null sources form one source; a source without words has target
    and copies 0.  Rows that repeat id and text share one draw.  An empty table gives an
    empty one.  Only the table of sources meets in one task.
    """
    measured = docs.select(
        F.struct("*").alias("doc"), F.col(source_column).cast("string").alias("own_source"),
        n_words(F.col(text_column)).alias("size"),
        F.xxhash64(F.col(id_column), whole(F.col(text_column))).alias("key"))
    sizes = stored(measured.select(F.col("own_source").alias("source"), "size", "key"), "mixing-sizes")
    targets = stored(_rates(source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights, share, max_repeat), max_repeat), "mixing-targets")

    part = F.col("rate") - F.floor("rate")
    seed = F.explode(F.sequence(F.lit(0), F.lit(SEEDS - 1))).alias("seed")
    drawn = (sizes.join(targets.withColumnRenamed("source", "seed_source"),
                        F.col("source").eqNullSafe(F.col("seed_source")))
             .select("seed_source", "size", "key", part.alias("part"), (part * F.col("source_size")).alias("wanted"), seed)
             .groupBy("seed_source", "seed")
             .agg(F.abs(F.sum(F.when(_draw(F.col("key"), F.col("seed")) < F.col("part"), F.col("size")).otherwise(0))
                        - F.first("wanted")).alias("missed")))
    seeds = drawn.groupBy("seed_source").agg(F.min(F.struct("missed", "seed"))["seed"].alias("seed"))
    rates = stored(
        targets.join(seeds, F.col("source").eqNullSafe(F.col("seed_source"))).drop("seed_source"),
        "mixing-rates")
    copies = F.floor("rate") + (_draw(F.col("key"), F.col("seed")) < part).cast("long")
    return (measured.join(rates, F.col("own_source").eqNullSafe(F.col("source")))
            .select("doc", "size", "source_size", "target", copies.alias("copies")))


def _rates(targets: DataFrame, max_repeat: float) -> DataFrame:
    """Add each source's repetition rate; 0 for a source without words."""
    return targets.withColumn("rate", F.when(
        F.col("source_size") > 0,
        F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeat)))).otherwise(F.lit(0.0)))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as many times as :func:`plan_mix` says, columns unchanged."""
    planned = plan_mix(docs, **options).where("copies > 0")
    return (planned.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
            .select("doc.*"))
