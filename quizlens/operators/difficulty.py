"""Question and topic difficulty: percent correct at several grains, extremes, mastery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens import config
from quizlens.functions.expressions import round2, safe_percent
from quizlens.operators.responses import knowledge_rows

def _correct():
    return F.count_if(F.col("is_correct"))


def _known():
    return F.count("is_correct")


def topic_accuracy(r: DataFrame) -> DataFrame:
    """two-decimal percent correct per (topic, timepoint) over all rows of the group.

    A group without knowledge rows (a survey-only topic) appears with null.
    """
    return (r.groupBy("topic", "timepoint")
            .agg(_correct().alias("_c"), _known().alias("_n"))
            .select("topic", "timepoint", round2(safe_percent("_c", "_n")).alias("pct_correct")))


def topic_improvement(topic_acc: DataFrame) -> DataFrame:
    """Before, after and the two-decimal rounding of their difference, for topics seen at both timepoints."""
    pre = F.col("timepoint") == "pre"
    post = F.col("timepoint") == "post"
    both = (topic_acc.groupBy("topic")
            .agg(F.max(F.when(pre, F.col("pct_correct"))).alias("pct_before"),
                 F.max(F.when(post, F.col("pct_correct"))).alias("pct_after"),
                 F.count_if(pre).alias("_np"), F.count_if(post).alias("_na"))
            .filter((F.col("_np") > 0) & (F.col("_na") > 0)))
    return both.select("topic", "pct_before", "pct_after",
                       round2(F.col("pct_after") - F.col("pct_before")).alias("improvement"))


def question_accuracy(r: DataFrame) -> DataFrame:
    """Unrounded percent correct per exact question text, all tests pooled."""
    return (knowledge_rows(r).filter(F.col("question").isNotNull())
            .groupBy("question")
            .agg(F.count(F.lit(1)).alias("n"), _correct().alias("_c"))
            .select("question", "n", safe_percent("_c", "n").alias("pct_correct")))


def topic_difficulty(r: DataFrame) -> DataFrame:
    """two-decimal percent correct per topic over knowledge rows, ranked hardest first.

    Topics come from a fixed rule list, so the ranking window sees at most one
    row per rule plus the default topic.
    """
    by_topic = (knowledge_rows(r).groupBy("topic")
                .agg(_correct().alias("_c"), _known().alias("_n"))
                .select("topic", round2(safe_percent("_c", "_n")).alias("pct_correct")))
    w = Window.orderBy("pct_correct", "topic")
    return by_topic.withColumn("rank", F.row_number().over(w).cast("int"))


def test_question_accuracy(r: DataFrame) -> DataFrame:
    """Unrounded percent correct per question within each test."""
    return (knowledge_rows(r).filter(F.col("question").isNotNull())
            .groupBy("session", "timepoint", "question")
            .agg(F.count(F.lit(1)).alias("n"), _correct().alias("_c"))
            .select("session", "timepoint", "question", "n",
                    safe_percent("_c", "n").alias("pct_correct")))


def knowledge_gaps(question_acc: DataFrame, n: int = config.KNOWLEDGE_GAPS_N) -> DataFrame:
    """The n questions with the lowest percent correct (a top-k, not a full sort)."""
    lowest = question_acc.orderBy("pct_correct", "question").limit(n)
    w = Window.orderBy("pct_correct", "question")
    return lowest.select(F.row_number().over(w).cast("int").alias("rank"), "question",
                         round2("pct_correct").alias("pct_correct"))


def topic_extremes(difficulty: DataFrame, n: int = config.TOPIC_EXTREMES_N) -> DataFrame:
    """First n and last n topics by difficulty rank, both listed in ascending order."""
    total = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    d = difficulty.withColumn("_total", total)
    hardest = d.filter(F.col("rank") <= n).select(
        F.lit("hardest").alias("kind"), F.col("rank").alias("position"), "topic",
        "pct_correct")
    first_easy = F.greatest(F.col("_total") - F.lit(n), F.lit(0))
    easiest = d.filter(F.col("rank") > first_easy).select(
        F.lit("easiest").alias("kind"), (F.col("rank") - first_easy).cast("int").alias("position"),
        "topic", "pct_correct")
    return hardest.unionByName(easiest)


def _kpi_text(question, pct):
    return F.concat(F.lit('"'), question, F.lit('" ('), F.format_string("%.2f", pct),
                    F.lit("%)"))


def test_extremes(test_question_acc: DataFrame) -> DataFrame:
    """Hardest and easiest question of each test; ties pick the least question text."""
    hard = F.min(F.struct(F.col("pct_correct"), F.col("question")))
    easy = F.min(F.struct((-F.col("pct_correct")).alias("neg"), F.col("question")))
    g = (test_question_acc.groupBy("session", "timepoint")
         .agg(hard.alias("_h"), easy.alias("_e")))
    hp = round2(F.col("_h.pct_correct"))
    ep = round2(-F.col("_e.neg"))
    return g.select(
        "session", "timepoint",
        F.col("_h.question").alias("hardest_question"), hp.alias("hardest_pct"),
        _kpi_text(F.col("_h.question"), hp).alias("hardest_text"),
        F.col("_e.question").alias("easiest_question"), ep.alias("easiest_pct"),
        _kpi_text(F.col("_e.question"), ep).alias("easiest_text"))


def topic_mastery(r: DataFrame, threshold: float = config.MASTERY_THRESHOLD) -> DataFrame:
    """Per topic, percent of players whose share correct reaches the threshold.

    Two aggregation levels: the share per (topic, player) with all tests
    pooled, then per topic the mean share and the percent at mastery.
    """
    shares = (knowledge_rows(r).filter(F.col("player").isNotNull())
              .groupBy("topic", "player")
              .agg(_correct().alias("_c"), F.count(F.lit(1)).alias("_n"))
              .select("topic", "_c", "_n", (F.col("_c") / F.col("_n")).alias("share")))
    # Compared without a quotient, whose rounding could miss a share right at the threshold.
    meets = F.when(F.lit(100) * F.col("_c") >= F.lit(float(threshold)) * F.col("_n"), 1).otherwise(0)
    return (shares.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("players"), F.avg("share").alias("avg_share"),
                 F.avg(meets).alias("_m"))
            .select("topic", "players", "avg_share",
                    round2(F.lit(100.0) * F.col("_m")).alias("pct_meeting")))


def test_topic_accuracy(r: DataFrame) -> DataFrame:
    """two-decimal percent correct per (session, timepoint, topic) over knowledge rows."""
    return (knowledge_rows(r).groupBy("session", "timepoint", "topic")
            .agg(F.count(F.lit(1)).alias("n"), _correct().alias("_c"))
            .select("session", "timepoint", "topic", "n",
                    round2(safe_percent("_c", "n")).alias("pct_correct")))


def question_discrimination(r: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per question: how well answering it correctly separates strong from weak attempts.

    discrimination is the point-biserial correlation (Pearson's r with the 0/1
    correct flag) between a response's correctness and its attempt's percent
    correct, over knowledge rows with a player.  Responses are counted per
    attempt, question and correctness before the join, so a shared nickname
    brings one row per question; the counts then weigh the correlation.  Null
    when either side has no variance.
    """
    keys = ["player", "session", "timepoint"]
    rows = (knowledge_rows(r).filter(F.col("player").isNotNull() & F.col("question").isNotNull())
            .groupBy(*keys, "question", F.col("is_correct").cast("double").alias("_x"))
            .agg(F.count(F.lit(1)).alias("_w")))
    scores = attempts.select(*keys, F.col("pct_correct").alias("_y"))
    joined = rows.join(scores, keys)
    w, x, y = F.col("_w"), F.col("_x"), F.col("_y")
    known = F.when(y.isNotNull(), w)
    n, sx, sy = F.sum(known), F.sum(known * x), F.sum(known * y)
    spread = (n * F.sum(known * x * x) - sx * sx) * (n * F.sum(known * y * y) - sy * sy)
    corr = F.try_divide(n * F.sum(known * x * y) - sx * sy, F.sqrt(F.when(spread > 1e-9, spread)))
    return (joined.groupBy("question")
            .agg(F.sum(w).alias("n"), (F.sum(w * x) / F.sum(F.when(x.isNotNull(), w))).alias("_p"), corr.alias("_r"))
            .select("question", "n", round2(F.lit(100.0) * F.col("_p")).alias("pct_correct"),
                    F.when(~F.isnan("_r"), F.col("_r")).alias("discrimination")))


def response_facts(r: DataFrame) -> DataFrame:
    """Response counts per (session, timepoint, topic, question, likert_score).

    A compact, map-side-combined summary (one row per distinct question,
    test and answer level) from which topic, question and test accuracy and
    the Likert construct counts can all be derived without another pass over
    the responses.
    """
    return (r.groupBy("session", "timepoint", "topic", "question", "likert_score")
            .agg(F.count(F.lit(1)).alias("rows"), _known().alias("known"),
                 _correct().alias("correct")))


def _pct(correct: str = "_c", known: str = "_n"):
    return round2(safe_percent(correct, known))


def topic_accuracy_from_facts(facts: DataFrame) -> DataFrame:
    """topic_accuracy computed from response facts."""
    return (facts.groupBy("topic", "timepoint")
            .agg(F.sum("correct").alias("_c"), F.sum("known").alias("_n"))
            .select("topic", "timepoint", _pct().alias("pct_correct")))


def question_accuracy_from_facts(facts: DataFrame) -> DataFrame:
    """question_accuracy computed from response facts."""
    return (facts.filter(F.col("question").isNotNull() & (F.col("known") > 0))
            .groupBy("question")
            .agg(F.sum("known").alias("n"), F.sum("correct").alias("_c"))
            .select("question", "n", safe_percent("_c", "n").alias("pct_correct")))


def topic_difficulty_from_facts(facts: DataFrame) -> DataFrame:
    """topic_difficulty computed from response facts (at most one row per topic rule)."""
    by_topic = (facts.filter(F.col("known") > 0).groupBy("topic")
                .agg(F.sum("correct").alias("_c"), F.sum("known").alias("_n"))
                .select("topic", _pct().alias("pct_correct")))
    w = Window.orderBy("pct_correct", "topic")
    return by_topic.withColumn("rank", F.row_number().over(w).cast("int"))


def test_question_accuracy_from_facts(facts: DataFrame) -> DataFrame:
    """test_question_accuracy computed from response facts."""
    return (facts.filter(F.col("question").isNotNull() & (F.col("known") > 0))
            .groupBy("session", "timepoint", "question")
            .agg(F.sum("known").alias("n"), F.sum("correct").alias("_c"))
            .select("session", "timepoint", "question", "n",
                    safe_percent("_c", "n").alias("pct_correct")))


def session_topic_improvement(facts: DataFrame) -> DataFrame:
    """Per (session, topic): two-decimal percent correct before and after, and their difference.

    Over knowledge rows, cohorts sharing a session number pooled; a row for
    every session and topic with knowledge rows at both timepoints.  Shows
    which session taught which topic, where topic_improvement pools all
    sessions.  Reads the response facts, one small aggregate.
    """
    pre = F.col("timepoint") == "pre"
    post = F.col("timepoint") == "post"
    known = facts.filter(F.col("known") > 0)
    g = (known.groupBy("session", "topic")
         .agg(F.sum(F.when(pre, F.col("correct"))).alias("_cb"),
              F.sum(F.when(pre, F.col("known"))).alias("_nb"),
              F.sum(F.when(post, F.col("correct"))).alias("_ca"),
              F.sum(F.when(post, F.col("known"))).alias("_na"))
         .filter(F.col("_nb").isNotNull() & F.col("_na").isNotNull()))
    before, after = _pct("_cb", "_nb"), _pct("_ca", "_na")
    return g.select("session", F.concat(F.lit(config.SESSION_LABEL_PREFIX), F.col("session"))
                    .alias("session_name"), "topic", before.alias("pct_before"),
                    after.alias("pct_after"), round2(after - before).alias("improvement"))
