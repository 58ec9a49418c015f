"""What participants learned, question by question."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def question_transitions(h: DataFrame) -> DataFrame:
    """Per question, participants by whether they got it right before and after training.

    ``h`` holds cleaned responses.  Only participants whose answers at each timepoint are all
    right or all wrong count; those who differ, as under a shared nickname, tell nothing.
    """
    def outcome(timepoint: str) -> tuple[Column, Column]:
        own = F.when(F.col("timepoint") == timepoint, F.col("is_correct"))
        return F.bool_and(own).alias(f"all_{timepoint}"), F.bool_or(own).alias(f"any_{timepoint}")

    answers = h.where("is_correct IS NOT NULL AND player IS NOT NULL AND question IS NOT NULL")
    pairs = (answers.groupBy("player", "session", "question").agg(*outcome("pre"), *outcome("post"))
             .where("all_pre = any_pre AND all_post = any_post"))
    return pairs.groupBy("question").agg(
        F.count("*").alias("pairs"), F.count_if(F.expr("NOT all_pre AND all_post")).alias("learned"),
        F.count_if(F.expr("all_pre AND NOT all_post")).alias("lost"), F.count_if(F.expr("all_pre AND all_post")).alias("kept_right"),
        F.count_if(F.expr("NOT all_pre AND NOT all_post")).alias("kept_wrong"))
