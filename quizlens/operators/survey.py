"""Likert-scale survey metrics: constructs, confidence target, rating pairs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens import config
from quizlens.config import Construct
from quizlens.functions.expressions import ceil_to_step, keyword_match, non_blank, round2
from quizlens.operators.responses import likert_rows
from quizlens.schema import ATTEMPT_KEYS

def _pre():
    return F.col("timepoint") == "pre"


def _post():
    return F.col("timepoint") == "post"


def construct_ids(constructs: Sequence[Construct], question: str = "question"):
    """Array of the ids of the constructs whose keywords the question contains."""
    ids = F.array(*[F.when(keyword_match(question, c.keywords), F.lit(c.id))
                    for c in constructs])
    return F.filter(ids, lambda x: x.isNotNull())


def _construct_label(constructs: Sequence[Construct]):
    pairs = []
    for c in constructs:
        pairs += [F.lit(c.id), F.lit(c.label)]
    return F.create_map(*pairs)


def likert_metrics(r: DataFrame,
                   constructs: Sequence[Construct] = config.SURVEY_CONSTRUCTS,
                   top_box: Iterable[int] = config.TOP_BOX) -> DataFrame:
    """Per construct: mean rating before/after, percent increase and top-box shares.

    Responses are first counted per (question, timepoint, rating), a
    map-side-combined aggregate with one row per distinct question and
    answer level, so keyword matching runs on that small table instead of on
    every response.  Each counted row is exploded into the constructs its
    question matches and one grouped aggregate computes every metric as
    count-weighted means.  A construct appears when any row's question
    matches, even if no rating does.
    """
    counted = (r.groupBy("question", "timepoint", "likert_score")
               .agg(F.count(F.lit(1)).alias("_n")))
    return likert_metrics_from_counts(counted, constructs, top_box)


def rating_counts_from_facts(facts: DataFrame) -> DataFrame:
    """(question, timepoint, likert_score, _n) counts from response facts."""
    return (facts.groupBy("question", "timepoint", "likert_score")
            .agg(F.sum("rows").alias("_n")))


def likert_metrics_from_counts(counted: DataFrame,
                               constructs: Sequence[Construct] = config.SURVEY_CONSTRUCTS,
                               top_box: Iterable[int] = config.TOP_BOX) -> DataFrame:
    """likert_metrics from (question, timepoint, likert_score, _n) counts of all responses."""
    tops = list(top_box)
    matched = counted.select("timepoint", "likert_score", "_n",
                             F.explode(construct_ids(constructs)).alias("construct"))
    score, n = F.col("likert_score"), F.col("_n")
    rated = score.isNotNull()

    def weighted_mean(cond, value):
        num = F.sum(F.when(cond & rated, value * n))
        den = F.sum(F.when(cond & rated, n))
        return F.try_divide(num.cast("double"), den.cast("double"))

    top = score.isin(tops).cast("int")
    agg = (matched.groupBy("construct")
           .agg(weighted_mean(_pre(), score).alias("_mb"),
                weighted_mean(_post(), score).alias("_ma"),
                weighted_mean(_pre(), top).alias("_tb"),
                weighted_mean(_post(), top).alias("_ta")))
    order = {c.id: i for i, c in enumerate(constructs)}
    pos = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return agg.select(
        "construct", _construct_label(constructs)[F.col("construct")].alias("label"),
        round2("_mb").alias("mean_before"), round2("_ma").alias("mean_after"),
        round2(F.try_divide(F.lit(100.0) * (F.col("_ma") - F.col("_mb")), F.col("_mb")))
        .alias("pct_increase"),
        round2(F.lit(100.0) * F.col("_tb")).alias("top_box_before"),
        round2(F.lit(100.0) * F.col("_ta")).alias("top_box_after"),
        pos[F.col("construct")].alias("construct_order"))


def pooled_construct_scores(r: DataFrame,
                            groups: Sequence[Construct] = config.CONFIDENCE_GROUPS
                            ) -> DataFrame:
    """Post ratings of the confidence groups, a row once per group it matches."""
    rows = likert_rows(r).filter(_post())
    return rows.select(F.explode(construct_ids(groups)).alias("construct"),
                       "file_name", "row_no", "player", "likert_score")


def confidence_target(pooled: DataFrame, step: float = config.CONFIDENCE_STEP) -> DataFrame:
    """Mean pooled rating rounded up to a multiple of ``step``; one row."""
    return pooled.agg(F.count(F.lit(1)).alias("n_scores"),
                      ceil_to_step(F.avg("likert_score"), step).alias("target"))


def _any_group(groups: Sequence[Construct]):
    return keyword_match("question", [k for g in groups for k in g.keywords])


def confidence_attainment(r: DataFrame,
                          groups: Sequence[Construct] = config.CONFIDENCE_GROUPS,
                          step: float = config.CONFIDENCE_STEP) -> DataFrame:
    """Percent of players whose mean post confidence reaches the pooled target.

    The target is a one-row aggregate, joined to the per-player means as a
    broadcast of exactly one row.
    """
    target = confidence_target(pooled_construct_scores(r, groups), step).select("target")
    per_player = (likert_rows(r).filter(_post() & F.col("player").isNotNull() & _any_group(groups))
                  .groupBy("player").agg(F.avg("likert_score").alias("_m")))
    meets = F.when(F.col("_m") >= F.col("target"), 1).otherwise(0)
    stats = (per_player.crossJoin(F.broadcast(target))
             .agg(F.count(F.lit(1)).alias("n_players"), F.avg(meets).alias("_p")))
    return (target.crossJoin(stats)
            .select("target", "n_players",
                    F.when(F.col("target").isNotNull(), round2(F.lit(100.0) * F.col("_p")))
                    .alias("pct_meeting")))


def rating_pairs(r: DataFrame,
                 keywords: Iterable[str] = config.ROLE_PAIR_KEYWORDS) -> DataFrame:
    """Every pre rating paired with every post rating of the same player.

    Ratings are first counted per (player, timepoint, score), so the join sees
    at most four rows per player and side and emits weighted pairs instead of
    the quadratic cross product; null players pair with each other.
    """
    rows = likert_rows(r).filter(keyword_match("question", keywords))
    counts = (rows.groupBy("player", "timepoint", "likert_score")
              .agg(F.count(F.lit(1)).alias("_n")))
    pre = counts.filter(_pre()).select(F.col("player").alias("_pp"),
                                     F.col("likert_score").alias("before"),
                                     F.col("_n").alias("_nb"))
    post = counts.filter(_post()).select(F.col("player").alias("_pa"),
                                       F.col("likert_score").alias("after"),
                                       F.col("_n").alias("_na"))
    pairs = pre.join(post, pre["_pp"].eqNullSafe(post["_pa"]))
    return pairs.select(F.col("_pp").alias("player"), "before", "after",
                        (F.col("_nb") * F.col("_na")).alias("pairs"),
                        (F.col("after") > F.col("before")).alias("improved"))


def rating_improvement_rate(pairs: DataFrame) -> DataFrame:
    """Total pairs and two-decimal percent of them that improved; one row."""
    return (pairs.agg(F.sum("pairs").alias("_p"),
                      F.sum(F.when(F.col("improved"), F.col("pairs")).otherwise(0)).alias("_i"))
            .select(F.coalesce(F.col("_p"), F.lit(0)).cast("bigint").alias("pairs"),
                    round2(F.try_divide(F.lit(100.0) * F.col("_i"), F.col("_p").cast("double")))
                    .alias("pct_improved")))


def construct_change(r: DataFrame,
                     groups: Sequence[Construct] = config.CONFIDENCE_GROUPS) -> DataFrame:
    """Per player: mean confidence rating before and after (sessions pooled), change."""
    rows = likert_rows(r).filter(F.col("player").isNotNull() & _any_group(groups))
    score = F.col("likert_score")
    g = (rows.groupBy("player")
         .agg(F.avg(F.when(_pre(), score)).alias("mean_pre"),
              F.avg(F.when(_post(), score)).alias("mean_post")))
    return g.withColumn("change", F.col("mean_post") - F.col("mean_pre"))


def mean_construct_change(change: DataFrame) -> DataFrame:
    """Players with a change and the two-decimal rounding of the mean change; one row."""
    return change.agg(F.count("change").alias("n_players"),
                      round2(F.avg("change")).alias("mean_change"))


def planned_change_rate(r: DataFrame,
                        keywords: Iterable[str] = config.PLANNED_CHANGE_KEYWORDS) -> DataFrame:
    """Among post answers to the improvement item with a planned change, percent non-blank."""
    rows = r.filter(_post() & keyword_match("question", keywords)
                    & F.col("planned_change").isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("n"),
                    round2(F.lit(100.0) * F.avg(non_blank("planned_change").cast("int")))
                    .alias("pct_planned"))


def participant_constructs(r: DataFrame,
                           constructs: Sequence[tuple[str, Sequence[str]]] =
                           config.PARTICIPANT_CONSTRUCTS) -> DataFrame:
    """Unrounded mean rating per attempt for each construct, matched on question text."""
    rows = with_lowered_question(r.filter(F.col("player").isNotNull()))
    return rows.groupBy(*ATTEMPT_KEYS).agg(*participant_construct_aggs(constructs))


LOWERED_QUESTION = "_question_lc"


def with_lowered_question(r: DataFrame) -> DataFrame:
    """Add the lower-cased question once, for aggregates that match many keywords."""
    return r.withColumn(LOWERED_QUESTION, F.lower(F.col("question")))


def participant_construct_aggs(constructs=config.PARTICIPANT_CONSTRUCTS):
    """Construct means; the input must carry ``with_lowered_question``'s column."""
    score = F.col("likert_score")
    # Most responses have no rating; these are passed over before the question is searched.
    return [F.avg(F.when(score.isNotNull() & keyword_match(LOWERED_QUESTION, kws, lowered=True), score)).alias(name)
            for name, kws in constructs]
