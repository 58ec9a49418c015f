"""Who takes part, what they still get wrong after training, and which answers mislead them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens import config
from quizlens.functions.expressions import round2, safe_percent
from quizlens.operators.responses import knowledge_rows
from quizlens.schema import ATTEMPT_KEYS

#: Participant details by which training needs are broken down.
ATTRIBUTES = ("role", "team", "experience")


def session_participation(r: DataFrame) -> DataFrame:
    """Per session: who took both tests or only one, who is new, and who returns later.

    A participant's first and last session come from a window over the player's sessions,
    of which a shared nickname has no more than anyone else.
    """
    number = F.col("session").cast("long")
    own = Window.partitionBy("player")
    taken = (r.where("player IS NOT NULL").groupBy("player", "session", "session_name")
             .agg(F.bool_or(F.col("timepoint") == "pre").alias("pre"), F.bool_or(F.col("timepoint") == "post").alias("post"))
             .withColumn("is_first", number == F.min(number).over(own))
             .withColumn("is_last", number == F.max(number).over(own)))
    return (taken.groupBy("session", "session_name")
            .agg(F.expr("count_if(pre AND post)").alias("both_tests"),
                 F.expr("count_if(pre AND NOT post)").alias("pre_only"),
                 F.expr("count_if(post AND NOT pre)").alias("post_only"),
                 F.count_if("is_first").alias("newcomers"),
                 F.expr("count_if(NOT is_last)").alias("returning_later"))
            .select("session", "session_name", "both_tests", "pre_only", "post_only",
                    round2(safe_percent("both_tests", F.col("both_tests") + F.col("pre_only"))).alias("pct_completed"),
                    "newcomers", "returning_later"))


def topic_results(r: DataFrame) -> DataFrame:
    """Answers after training per player, participant details and topic: ``n`` and ``correct``."""
    return (knowledge_rows(r).where("timepoint = 'post' AND player IS NOT NULL")
            .groupBy("player", *ATTRIBUTES, "topic")
            .agg(F.count("*").alias("n"), F.count_if("is_correct").alias("correct")))


def _is_below(threshold: float):
    """Percent correct under the threshold, compared without a quotient that rounding could move."""
    return F.lit(100) * F.col("correct") < F.lit(float(threshold)) * F.col("n")


def training_needs(results: DataFrame, threshold: float = config.MASTERY_THRESHOLD) -> DataFrame:
    """Per role, team and experience level: percent correct in each topic, and players below the threshold."""
    details = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES]))
    return (results.select("player", "topic", "n", "correct", details.alias("d"))
            .groupBy("d.attribute", "d.value", "topic", "player")
            .agg(F.sum("n").alias("n"), F.sum("correct").alias("correct"))
            .groupBy("attribute", "value", "topic")
            .agg(F.count("*").alias("players"), F.sum("n").alias("n"), F.sum("correct").alias("correct"),
                 F.count_if(_is_below(threshold)).alias("players_below"))
            .select("attribute", "value", "topic", "players", round2(safe_percent("correct", "n")).alias("pct_correct"),
                    "players_below", round2(safe_percent("players_below", "players")).alias("pct_below")))


def players_to_retrain(results: DataFrame, threshold: float = config.MASTERY_THRESHOLD) -> DataFrame:
    """The (player, topic) pairs below the threshold after training."""
    return (results.groupBy("player", "topic").agg(F.sum("n").alias("n"), F.sum("correct").alias("correct"))
            .where(_is_below(threshold))
            .select("player", "topic", "n", round2(safe_percent("correct", "n")).alias("pct_correct")))


def answer_option_analysis(r: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per question and answer: how often it is chosen before and after, and how strong those who choose it are.

    Responses are counted per attempt first, so a shared nickname brings one row per option
    to the join with the attempts; the counts then weigh the mean.
    """
    chosen = (knowledge_rows(r).where("question IS NOT NULL").groupBy(*ATTEMPT_KEYS, "question", "answer")
              .agg(F.count("*").alias("n"), F.count_if("is_correct").alias("correct")))
    scored = chosen.join(attempts.select(*ATTEMPT_KEYS, "pct_correct"), list(ATTEMPT_KEYS), "left")
    n = F.col("n")

    def at(timepoint: str):
        return F.sum(F.when(F.col("timepoint") == timepoint, n).otherwise(0)).alias(f"n_{timepoint}")

    options = scored.groupBy("question", "answer").agg(
        at("pre"), at("post"), F.sum("correct").alias("n_correct"),
        F.try_divide(F.sum(n * F.col("pct_correct")), F.sum(F.when(F.col("pct_correct").isNotNull(), n))).alias("mean_attempt_pct"))
    question = Window.partitionBy("question")
    shares = [safe_percent(f"n_{t}", F.sum(f"n_{t}").over(question)).alias(f"share_{t}") for t in ("pre", "post")]
    return options.select("question", "answer", "n_pre", "n_post", *shares, "n_correct", "mean_attempt_pct")
