"""Participant profile: score, construct ratings and first comments, pre and post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens import config
from quizlens.operators.scores import pivot_timepoints
from quizlens.operators.survey import participant_construct_aggs, with_lowered_question
from quizlens.operators.text import with_first_text
from quizlens.schema import ATTEMPT_KEYS, PARTICIPANT_KEYS

TEXT_COLUMNS = ("intended_application", "feedback")
PROFILE_MEASURES = ("final_score",) + tuple(
    name for name, _ in config.PARTICIPANT_CONSTRUCTS) + TEXT_COLUMNS


def attempt_profile(r: DataFrame) -> DataFrame:
    """Per attempt: final score, construct means and first comments, the comments joined on."""
    rows = with_lowered_question(r.filter(F.col("player").isNotNull()))
    attempts = (rows.groupBy(*ATTEMPT_KEYS)
                .agg(F.max("total_points").alias("final_score"),
                     *participant_construct_aggs(config.PARTICIPANT_CONSTRUCTS)))
    return with_first_text(attempts, r, TEXT_COLUMNS)


def participant_profile(r: DataFrame) -> DataFrame:
    """One row per participant with every profile measure as ``_post`` and ``_pre``."""
    wide = pivot_timepoints(attempt_profile(r), PROFILE_MEASURES)
    return wide.select(*PROFILE_COLUMNS)


PROFILE_COLUMNS = PARTICIPANT_KEYS + tuple(
    f"{m}_{tp}" for m in PROFILE_MEASURES for tp in ("post", "pre"))
