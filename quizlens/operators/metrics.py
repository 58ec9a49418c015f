"""The KPI table: every summary metric as an ordered (metric, value) row.

Each block is a small aggregate of the response table; the blocks are
unioned and ordered by (block, position).  The table has a fixed, small
number of rows whatever the input size (topics come from a fixed rule list,
tests from session numbers), so numbering rows within it is cheap.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlens import config
from quizlens.operators import difficulty as D
from quizlens.operators import scores as S
from quizlens.operators import survey as V

KPI_COLUMNS = ("block", "position", "metric_id", "subject", "metric", "value", "value_text")
#: Response columns that the KPI table needs.
KPI_INPUTS = ("file_name", "row_no", "player", "session", "session_name", "timepoint", "topic", "question", "is_correct",
              "likert_score", "total_points", "answer_time_sec", "planned_change")
#: Identifiers of the three rows per topic, in order.
TOPIC_METRICS = ("topic_before", "topic_after", "topic_improvement")


def label(template: str, **cols: Column) -> Column:
    """Fill ``{name}`` placeholders of a label template with column values."""
    parts = re.split(r"\{(\w+)\}", template)
    pieces = []
    for i, p in enumerate(parts):
        if i % 2:
            pieces.append(cols[p].cast("string"))
        elif p:
            pieces.append(F.lit(p))
    return F.concat(*pieces) if len(pieces) > 1 else pieces[0]


def _rows(df: DataFrame, block: int, items: list[tuple[str, Column, Column, Column]],
          a: Column | None = None, b: Column | None = None,
          subject: Column | None = None) -> DataFrame:
    """Emit several labelled rows per input row; order key (a, b, item index).

    ``subject`` names what the row measures (a topic, construct, question or
    test); null when the metric covers all responses.
    """
    a = F.lit(0) if a is None else a
    b = F.lit("") if b is None else b
    subject = F.lit(None) if subject is None else subject
    structs = [F.struct(F.lit(i).alias("c"), F.lit(metric_id).alias("metric_id"), m.alias("metric"),
                        v.cast("double").alias("value"), t.cast("string").alias("value_text"))
               for i, (metric_id, m, v, t) in enumerate(items)]
    return (df.select(a.cast("int").alias("_a"), b.cast("string").alias("_b"),
                      subject.cast("string").alias("subject"), F.inline(F.array(*structs)))
            .select(F.lit(block).alias("block"), "_a", "_b", F.col("c").alias("_c"),
                    "metric_id", "subject", "metric", "value", "value_text"))


def _num(metric_id: str, metric: Column, value: Column):
    return metric_id, metric, value, F.lit(None).cast("string")


def metrics_long(improvement: DataFrame) -> DataFrame:
    """Three labelled rows per topic: before, after and improvement."""
    t = F.col("topic")
    items = [
        (label(config.LABEL_TOPIC_BEFORE, topic=t), F.col("pct_before")),
        (label(config.LABEL_TOPIC_AFTER, topic=t), F.col("pct_after")),
        (label(config.LABEL_TOPIC_IMPROVEMENT, topic=t), F.col("improvement")),
    ]
    structs = [F.struct(F.lit(i + 1).alias("position"), m.alias("metric"),
                        v.cast("double").alias("value")) for i, (m, v) in enumerate(items)]
    return improvement.select("topic", F.inline(F.array(*structs)))


def _likert_block(lm: DataFrame, block: int, ids: list[str]) -> DataFrame:
    lab = F.col("label")
    items = [
        _num("likert_mean_before", label(config.LABEL_LIKERT_BEFORE, label=lab), F.col("mean_before")),
        _num("likert_mean_after", label(config.LABEL_LIKERT_AFTER, label=lab), F.col("mean_after")),
        _num("likert_increase", label(config.LABEL_LIKERT_INCREASE, label=lab), F.col("pct_increase")),
        _num("likert_top_before", label(config.LABEL_LIKERT_TOP_BEFORE, label=lab), F.col("top_box_before")),
        _num("likert_top_after", label(config.LABEL_LIKERT_TOP_AFTER, label=lab), F.col("top_box_after")),
    ]
    return _rows(lm.filter(F.col("construct").isin(ids)), block, items,
                 a=F.col("construct_order"), subject=F.col("construct"))


def _threshold_text(threshold: float) -> str:
    return str(int(threshold)) if float(threshold).is_integer() else str(threshold)


def metrics_summary(r: DataFrame, target: float = config.TARGET_SCORE,
                    threshold: float = config.MASTERY_THRESHOLD,
                    has_planned_change: bool = True,
                    attempts: DataFrame | None = None,
                    facts: DataFrame | None = None) -> DataFrame:
    """All KPI blocks in report order, with the columns ``KPI_COLUMNS``.

    ``metric_id`` and ``subject`` tell rows with the same label apart.  Block 11
    is left out unless the inputs have a planned-change column.

    ``attempts`` and ``facts`` may pass an already computed attempt summary
    and response facts (``difficulty.response_facts``) of ``r``; the topic,
    question, test and Likert blocks read only the facts.
    """
    if attempts is None:
        attempts = S.attempt_summary(r)
    if facts is None:
        facts = D.response_facts(r)
    wide = S.wide_summary(attempts)
    blocks = []

    kpi = S._score_kpi_select(wide.agg(*S._score_kpi_aggs(target)), ())
    blocks.append(_rows(kpi, 1, [
        _num("score_mean_before", F.lit(config.LABEL_MEAN_BEFORE), F.col("mean_before")),
        _num("score_mean_after", F.lit(config.LABEL_MEAN_AFTER), F.col("mean_after")),
        _num("score_gain", F.lit(config.LABEL_GAIN), F.col("gain")),
        _num("score_improved", F.lit(config.LABEL_PCT_IMPROVED), F.col("pct_improved")),
    ]))
    blocks.append(_rows(kpi, 2, [
        _num("target_before", F.lit(config.LABEL_TARGET_BEFORE), F.col("pct_target_before")),
        _num("target_after", F.lit(config.LABEL_TARGET_AFTER), F.col("pct_target_after")),
    ]))

    ml = metrics_long(D.topic_improvement(D.topic_accuracy_from_facts(facts)))
    blocks.append(ml.select(F.lit(3).alias("block"), F.lit(0).alias("_a"),
                            F.col("topic").alias("_b"), F.col("position").alias("_c"),
                            F.element_at(F.array(*map(F.lit, TOPIC_METRICS)), F.col("position")).alias("metric_id"),
                            F.col("topic").alias("subject"), "metric", "value", F.lit(None).cast("string").alias("value_text")))

    lm = V.likert_metrics_from_counts(V.rating_counts_from_facts(facts))
    first_ids = [config.ROLE_CLARITY.id, *[g.id for g in config.CONFIDENCE_GROUPS],
                 config.PRACTICAL.id, config.USEFULNESS.id]
    blocks.append(_likert_block(lm, 4, first_ids))

    conf_ids = [g.id for g in config.CONFIDENCE_GROUPS]
    conf_present = (lm.filter(F.col("construct").isin(conf_ids))
                    .agg((F.count(F.lit(1)) > 0).alias("_present")))
    att = V.confidence_attainment(r).crossJoin(conf_present).filter(F.col("_present"))
    blocks.append(_rows(att, 5, [
        _num("confidence_target", F.lit(config.LABEL_CONFIDENCE_TARGET), F.col("target")),
        _num("confidence_meeting", F.lit(config.LABEL_CONFIDENCE_MEETING), F.col("pct_meeting")),
    ]))

    gaps = D.knowledge_gaps(D.question_accuracy_from_facts(facts))
    blocks.append(_rows(gaps, 6, [
        _num("lowest_question", label(config.LABEL_LOWEST_QUESTION, question=F.col("question")),
             F.col("pct_correct"))], a=F.col("rank"), subject=F.col("question")))

    diff = D.topic_difficulty_from_facts(facts)
    t = F.col("topic")
    blocks.append(_rows(diff, 7, [_num("topic_difficulty", label(config.LABEL_DOMAIN_DIFFICULTY, topic=t),
                                       F.col("pct_correct"))],
                        a=F.lit(1), b=F.format_string("%06d", F.col("rank")), subject=t))
    ext = D.topic_extremes(diff)
    blocks.append(_rows(ext.filter(F.col("kind") == "hardest"), 7,
                        [_num("hardest_topic", label(config.LABEL_HARDEST_DOMAIN, topic=t), F.col("pct_correct"))],
                        a=F.lit(2), b=F.format_string("%06d", F.col("position")), subject=t))
    blocks.append(_rows(ext.filter(F.col("kind") == "easiest"), 7,
                        [_num("easiest_topic", label(config.LABEL_EASIEST_DOMAIN, topic=t), F.col("pct_correct"))],
                        a=F.lit(3), b=F.format_string("%06d", F.col("position")), subject=t))

    te = D.test_extremes(D.test_question_accuracy_from_facts(facts))
    sess, tp = F.col("session"), F.col("timepoint")
    blocks.append(_rows(te, 8, [
        ("hardest_question", label(config.LABEL_HARDEST_QUESTION, session=sess, timepoint=tp),
         F.lit(None), F.col("hardest_text")),
        ("easiest_question", label(config.LABEL_EASIEST_QUESTION, session=sess, timepoint=tp),
         F.lit(None), F.col("easiest_text")),
    ], b=F.concat(sess, F.lit("\u0000"), tp), subject=F.concat_ws(" ", sess, tp)))

    rate = V.rating_improvement_rate(V.rating_pairs(r))
    blocks.append(_rows(rate, 9, [_num("role_clarity_improved", F.lit(config.LABEL_ROLE_IMPROVED),
                                       F.col("pct_improved"))]))

    change = (V.mean_construct_change(V.construct_change(r)).crossJoin(conf_present)
              .filter(F.col("_present")))
    blocks.append(_rows(change, 10, [_num("confidence_change", F.lit(config.LABEL_CONFIDENCE_CHANGE),
                                          F.col("mean_change"))]))

    if has_planned_change:
        planned = V.planned_change_rate(r)
        blocks.append(_rows(planned, 11, [_num("planned_change", F.lit(config.LABEL_PLANNED_CHANGE),
                                               F.col("pct_planned"))]))

    blocks.append(_likert_block(lm, 12, [config.NEW_LEARNING.id, config.RECOMMENDATION.id]))

    mastery = D.topic_mastery(r, threshold)
    blocks.append(_rows(mastery, 13, [
        _num("topic_mastery", label(config.LABEL_MASTERY, threshold=F.lit(_threshold_text(threshold)), topic=t),
             F.col("pct_meeting"))], b=t, subject=t))

    table = blocks[0]
    for b in blocks[1:]:
        table = table.unionByName(b)
    # The KPI table is bounded (tens of rows), so this window runs on a tiny input.
    w = Window.partitionBy("block").orderBy("_a", "_b", "_c")
    return table.select("block", F.row_number().over(w).cast("int").alias("position"),
                        "metric_id", "subject", "metric", "value", "value_text")


def metrics_csv_rows(kpi: DataFrame) -> DataFrame:
    """Two-column (Metric, Value) view of the KPI table in block order."""
    # As a decimal, large values are not written with an exponent.
    plain = F.regexp_replace(F.col("value").try_cast("decimal(38,2)").cast("string"), "0$", "")
    value = F.coalesce("value_text", plain, F.col("value").cast("string"))
    return kpi.orderBy("block", "position").select(F.col("metric").alias("Metric"),
                                                    value.alias("Value"))
