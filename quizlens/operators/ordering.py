"""Global row numbering without funnelling all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "n",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in a total order given by ``order``.

    The rows are range-partitioned on the order and checkpointed, which fixes
    each row's partition; per-partition counts (one row per partition, a
    bounded broadcast) give every partition its offset, and a window within
    each partition adds the local position.  ``order`` must be a total order
    (ties make positions among the tied rows arbitrary).
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.select("*", *[c.alias(f"_k{i}") for i, c in enumerate(order)])
    keys = [F.col(f"_k{i}") for i in range(len(order))]
    placed = (keyed.repartitionByRange(partitions, *keys)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_cnt").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*keys))
    numbered = (placed.join(F.broadcast(offsets), "_pid")
                .withColumn(name, (F.col("_off") + local).cast("int")))
    return numbered.drop("_pid", "_off", *[f"_k{i}" for i in range(len(order))])
