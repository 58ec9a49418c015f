"""Participant scores: attempts, before/after pairing, change, percentiles, KPIs.

A *participant* is a (player, session) pair; an *attempt* is a participant's
responses to one timepoint.  All aggregates are plain ``groupBy`` aggregates,
so Spark combines them map-side before the shuffle and a hot player (a shared
nickname) costs one partial row per task, not a skewed reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens import config
from quizlens.functions.expressions import round2, safe_percent
from quizlens.schema import ATTEMPT_KEYS, PARTICIPANT_KEYS, WIDE_MEASURES

ATTEMPT_COLUMNS = ATTEMPT_KEYS + (
    "final_score", "total_questions", "num_correct", "pct_correct", "avg_answer_time_sec",
)

# Number of score buckets, between approximate quantiles, used for distributed prefix sums.
PERCENTILE_BUCKETS = 128
#: Parts into which attempts with the same score are dealt to meet their percentile.
RANK_COPIES = 16


def attempt_summary(r: DataFrame) -> DataFrame:
    """Final score, questions, correct answers, percent correct and mean time per attempt.

    Score and time are taken over all the attempt's rows, Likert rows included;
    the counts over knowledge rows only.  Null players are dropped.
    """
    agg = (r.filter(F.col("player").isNotNull())
           .groupBy(*ATTEMPT_KEYS)
           .agg(F.max("total_points").alias("final_score"),
                F.count("is_correct").alias("total_questions"),
                F.count_if(F.col("is_correct")).alias("num_correct"),
                F.avg("answer_time_sec").alias("avg_answer_time_sec")))
    return agg.select(
        *ATTEMPT_KEYS, "final_score", "total_questions", "num_correct",
        round2(safe_percent("num_correct", "total_questions")).alias("pct_correct"),
        "avg_answer_time_sec")


def pivot_timepoints(attempts: DataFrame, measures: tuple[str, ...],
                     keys: tuple[str, ...] = PARTICIPANT_KEYS) -> DataFrame:
    """One row per participant with ``{measure}_post`` and ``{measure}_pre`` columns.

    Acts as a full outer pairing: a participant with one attempt keeps a row
    whose other side is null.  Written as conditional aggregation (what
    ``pivot`` with fixed values compiles to), with at most one attempt per
    participant and timepoint.
    """
    cols = []
    for m in measures:
        for tp in ("post", "pre"):
            cols.append(F.max(F.when(F.col("timepoint") == tp, F.col(m))).alias(f"{m}_{tp}"))
    return attempts.groupBy(*keys).agg(*cols)


def wide_summary(attempts: DataFrame) -> DataFrame:
    """Pre and post attempt of each participant side by side."""
    return pivot_timepoints(attempts, WIDE_MEASURES)


def score_change_columns(wide: DataFrame) -> DataFrame:
    """Add score_change (post - pre) and improved_flag (1 when strictly positive)."""
    change = F.col("final_score_post") - F.col("final_score_pre")
    return (wide.withColumn("score_change", change)
            .withColumn("improved_flag",
                        F.when(change > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")))


def score_change(wide: DataFrame) -> DataFrame:
    """Change in final score and whether it improved, per participant."""
    return score_change_columns(wide).select("player", "session", "score_change",
                                             "improved_flag")


def target_flag_columns(wide: DataFrame, target: float = config.TARGET_SCORE) -> DataFrame:
    """Add 0/1 flags for a final score at or above the target, before and after."""
    def flag(c):
        return F.when(F.col(c) >= F.lit(float(target)), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return (wide.withColumn("meets_target_before", flag("final_score_pre"))
            .withColumn("meets_target_after", flag("final_score_post")))


def target_flags(wide: DataFrame, target: float = config.TARGET_SCORE) -> DataFrame:
    """Per participant: reached the target score before / after training."""
    return target_flag_columns(wide, target).select(
        "player", "session", "meets_target_before", "meets_target_after")


def score_ranks(scores: DataFrame, group: str = "timepoint", value: str = "score",
                buckets: int = PERCENTILE_BUCKETS) -> DataFrame:
    """Mean-rank percentile of every distinct value within each group.

    ``scores`` has one row per ranked item (nulls excluded by the caller).  The
    result has one row per distinct (group, value): ``percentile`` =
    round2(100 * (below + (ties + 1) / 2) / n).

    The global prefix sum is computed without moving all values into one
    task: distinct values are counted and dealt into buckets between approximate
    quantiles of the distinct values, which an outlier can't empty.  Bucket
    totals (at most ``buckets`` per group) give each bucket's offset, and a
    window partitioned by bucket adds the ties below within the bucket.
    """
    hist = scores.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = hist.groupBy(group).agg(F.percentile_approx(value, cuts).alias("_cuts"),
                                     F.sum("_n").alias("_total"))
    bucket = F.size(F.filter("_cuts", lambda c: c < F.col(value)))
    # One row per group: a bounded broadcast.
    hist = hist.join(F.broadcast(bounds), group).withColumn("_bucket", bucket)
    bucket_totals = hist.groupBy(group, "_bucket").agg(F.sum("_n").alias("_bn"))
    # At most `buckets` rows per group, so the window below is bounded.
    offsets = bucket_totals.withColumn(
        "_offset", F.coalesce(F.sum("_bn").over(
            Window.partitionBy(group).orderBy("_bucket")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy(group, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (hist.join(F.broadcast(offsets.select(group, "_bucket", "_offset")),
                        [group, "_bucket"])
              .withColumn("_below", F.col("_offset")
                          + F.coalesce(F.sum("_n").over(within), F.lit(0))))
    rank = F.col("_below") + (F.col("_n") + F.lit(1)) / F.lit(2.0)
    return ranked.select(group, value,
                         round2(F.lit(100.0) * rank / F.col("_total")).alias("percentile"))


def attempt_percentiles(attempts: DataFrame) -> DataFrame:
    """Attempts with the percentile of their final score within their timepoint."""
    scores = (attempts.filter(F.col("final_score").isNotNull())
              .select("timepoint", F.col("final_score").alias("score")))
    ranks = score_ranks(scores).withColumnRenamed("score", "final_score")
    # A common score, or none, is met in several parts; each part gets its own copy of the ranks.
    part = F.pmod(F.xxhash64("player", "session"), F.lit(RANK_COPIES)).cast("int")
    copies = ranks.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(RANK_COPIES - 1))))
    return (attempts.withColumn("_part", part)
            .join(copies, ["timepoint", "final_score", "_part"], "left").drop("_part"))


def wide_report(attempts: DataFrame, target: float = config.TARGET_SCORE) -> DataFrame:
    """Wide summary with score change, percentiles and target flags."""
    ranked = attempt_percentiles(attempts)
    wide = pivot_timepoints(ranked, WIDE_MEASURES + ("percentile",))
    wide = (wide.withColumnRenamed("percentile_pre", "percentile_before")
            .withColumnRenamed("percentile_post", "percentile_after"))
    wide = target_flag_columns(score_change_columns(wide), target)
    return wide.select(*WIDE_REPORT_COLUMNS)


def score_percentiles(attempts: DataFrame) -> DataFrame:
    """Percentile of every participant's pre and post final score across sessions."""
    ranked = attempt_percentiles(attempts)
    wide = pivot_timepoints(ranked, ("percentile",), keys=("player", "session"))
    return wide.select("player", "session",
                       F.col("percentile_pre").alias("percentile_before"),
                       F.col("percentile_post").alias("percentile_after"))


def approx_score_percentiles(attempts: DataFrame, steps: int = 400,
                             accuracy: int = 20000) -> DataFrame:
    """Approximate score percentiles from one quantile sketch per timepoint.

    Each timepoint's scores are summarised by ``steps - 1`` approximate
    quantiles (a one-row aggregate per timepoint, merged map-side).  A score s
    then gets (L + E / 2) / steps + 1 / (2n), with L and E the numbers of
    quantiles below and equal to s: within about 1 / steps of the exact mean
    rank, equal for equal scores, and with no shuffle of participant rows.
    """
    probs = [i / steps for i in range(1, steps)]
    sketch = (attempts.filter(F.col("final_score").isNotNull())
              .groupBy("timepoint")
              .agg(F.percentile_approx("final_score", probs, accuracy).alias("_q"),
                   F.count(F.lit(1)).alias("_n")))
    s = F.col("final_score")
    below = F.size(F.filter("_q", lambda q: q < s))
    equal = F.size(F.filter("_q", lambda q: q == s))
    est = (below + equal / F.lit(2.0)) / F.lit(float(steps)) + F.lit(0.5) / F.col("_n")
    pct = F.when(s.isNotNull(), round2(F.lit(100.0) * F.least(est, F.lit(1.0))))
    # Two sketch rows (one per timepoint): a bounded broadcast.
    ranked = (attempts.join(F.broadcast(sketch), "timepoint", "left")
              .withColumn("percentile", pct))
    wide = pivot_timepoints(ranked, ("percentile",), keys=("player", "session"))
    return wide.select("player", "session",
                       F.col("percentile_pre").alias("percentile_before"),
                       F.col("percentile_post").alias("percentile_after"))


def _score_kpi_aggs(target: float):
    pre, post = F.col("final_score_pre"), F.col("final_score_post")
    improved = F.when(post - pre > 0, 1).otherwise(0)
    hit_pre = F.when(pre >= F.lit(float(target)), 1).otherwise(0)
    hit_post = F.when(post >= F.lit(float(target)), 1).otherwise(0)
    return [
        F.count(F.lit(1)).alias("participants"),
        F.avg(pre).alias("_mb"), F.avg(post).alias("_ma"),
        F.avg(improved).alias("_imp"),
        F.avg(hit_pre).alias("_tb"), F.avg(hit_post).alias("_ta"),
    ]


def _score_kpi_select(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return df.select(
        *keys, "participants",
        round2("_mb").alias("mean_before"), round2("_ma").alias("mean_after"),
        round2(F.col("_ma") - F.col("_mb")).alias("gain"),
        round2(F.lit(100.0) * F.col("_imp")).alias("pct_improved"),
        round2(F.lit(100.0) * F.col("_tb")).alias("pct_target_before"),
        round2(F.lit(100.0) * F.col("_ta")).alias("pct_target_after"))


def cohort_score_kpis(wide: DataFrame) -> DataFrame:
    """Mean score before and after, their difference and percent improved, overall."""
    out = _score_kpi_select(wide.agg(*_score_kpi_aggs(config.TARGET_SCORE)), ())
    return out.select("participants", "mean_before", "mean_after", "gain", "pct_improved")


def target_attainment(wide: DataFrame, target: float = config.TARGET_SCORE) -> DataFrame:
    """Percent of all participants at or above the target, before and after."""
    out = _score_kpi_select(wide.agg(*_score_kpi_aggs(target)), ())
    return out.select("pct_target_before", "pct_target_after")


def session_score_kpis(wide: DataFrame, target: float = config.TARGET_SCORE) -> DataFrame:
    """Score KPIs per training session, cohorts sharing a session number pooled."""
    keys = ("session", "session_name")
    return _score_kpi_select(wide.groupBy(*keys).agg(*_score_kpi_aggs(target)), keys)


def approx_distinct_players(r: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null players per test."""
    return (r.groupBy("session", "timepoint")
            .agg(F.approx_count_distinct("player", rsd).cast("double")
                 .alias("players_estimate")))


WIDE_SUMMARY_COLUMNS = PARTICIPANT_KEYS + tuple(
    f"{m}_{tp}" for m in WIDE_MEASURES for tp in ("post", "pre"))
WIDE_REPORT_COLUMNS = WIDE_SUMMARY_COLUMNS + (
    "score_change", "improved_flag", "percentile_before", "percentile_after",
    "meets_target_before", "meets_target_after",
)


def paired_score_change(wide: DataFrame) -> DataFrame:
    """Per session, score change over participants with both a pre and a post attempt.

    Unlike the cohort KPIs (a difference of unpaired means), every figure
    here uses the same paired participants on both sides.
    """
    paired = wide.filter(F.col("final_score_pre").isNotNull()
                         & F.col("final_score_post").isNotNull())
    change = F.col("final_score_post") - F.col("final_score_pre")
    return (paired.groupBy("session", "session_name")
            .agg(F.count(F.lit(1)).alias("paired"),
                 F.avg("final_score_pre").alias("_b"), F.avg("final_score_post").alias("_a"),
                 F.avg(change).alias("_c"),
                 F.avg(F.when(change > 0, 1).otherwise(0)).alias("_i"))
            .select("session", "session_name", "paired", round2("_b").alias("mean_before"),
                    round2("_a").alias("mean_after"), round2("_c").alias("mean_change"),
                    round2(F.lit(100.0) * F.col("_i")).alias("pct_improved")))
