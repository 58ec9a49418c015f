"""How the score figures stood at the end of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlens import config
from quizlens.functions.expressions import round2

PARTICIPANT = ["player", "session"]


def kpi_history(r: DataFrame, target: float = config.TARGET_SCORE) -> DataFrame:
    """Score KPIs per calendar month (UTC), each from the responses exported before its end.

    A participant changes the figures only in months in which one of their scores does.  So
    each contributes what changes, and the figures are running sums over the months.
    """
    month = F.trunc(F.to_utc_timestamp("exported_at", F.current_timezone()), "month")
    span = r.agg(F.min(month).alias("first"), F.max(month).alias("last"))
    months = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))

    best = [F.max(F.when(F.col("timepoint") == t, F.col("total_points"))).alias(t) for t in ("pre", "post")]
    so_far = Window.partitionBy(*PARTICIPANT).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    states = (r.where(F.col("player").isNotNull()).groupBy(*PARTICIPANT, month.alias("month")).agg(*best)
              .select(*PARTICIPANT, "month", *[F.max(t).over(so_far).alias(t) for t in ("pre", "post")]))
    zero = F.lit(0.0)
    figures = {"participants": F.lit(1.0), "sum_pre": F.coalesce("pre", zero), "sum_post": F.coalesce("post", zero),
               "n_pre": F.col("pre").isNotNull().cast("double"), "n_post": F.col("post").isNotNull().cast("double"),
               "improved": F.coalesce((F.col("post") > F.col("pre")).cast("double"), zero),
               "hit_pre": F.coalesce((F.col("pre") >= target).cast("double"), zero),
               "hit_post": F.coalesce((F.col("post") >= target).cast("double"), zero)}
    before = Window.partitionBy(*PARTICIPANT).orderBy("month")
    changes = (states.select(*PARTICIPANT, "month", *[f.alias(name) for name, f in figures.items()])
               .select("month", *[(F.col(c) - F.coalesce(F.lag(c).over(before), zero)).alias(c) for c in figures])
               .groupBy("month").agg(*[F.sum(c).alias(c) for c in figures]))
    # One row per month meets in this window.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = months.join(changes, "month", "left").select("month", *[F.coalesce(F.sum(c).over(running), zero).alias(c) for c in figures])
    before_mean, after_mean = F.try_divide("sum_pre", "n_pre"), F.try_divide("sum_post", "n_post")

    def percent(part: str, name: str) -> Column:
        return round2(F.try_divide(F.lit(100.0) * F.col(part), F.col("participants"))).alias(name)

    return totals.select(
        "month", F.col("participants").cast("bigint").alias("participants"), round2(before_mean).alias("mean_before"),
        round2(after_mean).alias("mean_after"), round2(after_mean - before_mean).alias("gain"), percent("improved", "pct_improved"),
        percent("hit_pre", "pct_target_before"), percent("hit_post", "pct_target_after"))
