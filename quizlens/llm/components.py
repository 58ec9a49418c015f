"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    In each round a node takes the smallest label beside it and then the label of that label,
    so labels travel twice as far every time.  Rounds end when none changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("label")), "labels")
    while True:
        around = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("around")))
        nearer = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.col("label").alias("was"), F.least("label", "around").alias("label"))
        above = labels.select(F.col("node").alias("up"), F.col("label").alias("above"))
        moved = stored(nearer.join(above, nearer["label"] == above["up"], "left")
                       .select("node", "was", F.least("label", F.coalesce("above", "label")).alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("label != was").isEmpty():
            return labels.withColumnRenamed("label", "component")
