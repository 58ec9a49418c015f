"""Results for people outside the programme, in which nobody stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens.operators.lookup import look_up

GROUP = ["session", "role", "team", "experience"]
MEASURES = ("final_score_pre", "final_score_post", "pct_correct_pre", "pct_correct_post")


def coarser_groups(counts: DataFrame, least: int) -> DataFrame:
    """What becomes of each group: ``counts`` has one row per group with its ``rows``.

    In groups of fewer than ``least`` rows, experience, then team, then role turns null, and
    they merge with others at each step.  Groups still too small at the end are left out.
    """
    shown = [f"shown_{c}" for c in GROUP]
    groups = counts.select("*", *[F.col(c).alias(s) for c, s in zip(GROUP, shown)])
    size = F.sum("rows").over(Window.partitionBy(*shown))
    for column in ("shown_experience", "shown_team", "shown_role"):
        groups = groups.withColumn("size", size).withColumn(column, F.when(F.col("size") >= least, F.col(column)))
    return groups.withColumn("size", size).where(F.col("size") >= least).drop("size")


def shareable_results(wide: DataFrame, details: DataFrame, least: int = 5) -> DataFrame:
    """Scores of all participants without names, in groups of at least ``least``.

    ``wide`` has one row per participant and session, ``details`` the role, team and experience
    of each player.  Groups are counted first, and only the counts are merged.
    """
    rows = look_up(wide, details, "player", spread=("player", "session"))
    group = F.xxhash64(*[c for g in GROUP for c in (F.col(g), F.col(g).isNull())])
    shown = (coarser_groups(rows.groupBy(*GROUP).agg(F.count("*").alias("rows")), least)
             .select(group.alias("group"), *[F.col(f"shown_{c}").alias(f"shown_{c}") for c in GROUP[1:]], F.lit(True).alias("shown")))
    return (look_up(rows.withColumn("group", group), shown, "group", spread=("player", "session")).where("shown")
            .select("session", "session_name", *[F.col(f"shown_{c}").alias(c) for c in GROUP[1:]], *MEASURES))
