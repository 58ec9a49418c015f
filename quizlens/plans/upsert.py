"""Keep a stored wide participant summary current as export batches arrive.

The store keeps, per attempt, the mergeable partial aggregates behind the
wide summary (maximum running total, knowledge and correct counts, sum and
count of answer times) plus the ids of the batches merged so far.  Merging a
batch aggregates only the batch's rows, combines them with the stored
partials, and derives the wide summary again; percentiles depend on every
participant, so they are refreshed for all rows.

A merge first stores its batch's partials in ``{store}/batches/``.  Then it
combines everything stored there by now into a new version folder
``{store}/v-{number of batches}-{stamp}/`` holding ``state``, ``wide`` and
``batches``, which a marker commits.  Of two merges that overlap, the one that
lists the batches later sees both, so the version with the most batches holds
all of them and is the one to read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens import config
from quizlens.functions.expressions import round2, safe_percent
from quizlens.operators import responses as R
from quizlens.operators import scores as S
from quizlens.schema import ATTEMPT_KEYS
from quizlens.sinks.storage import (SUCCESS_MARKER, committed_folders, list_names, new_stamp,
                                    publish_table, write_marker)

PARTIAL_SCHEMA = ("player string, session string, session_name string, timepoint string, "
                  "max_total double, n_known bigint, n_correct bigint, sum_time double, "
                  "n_time bigint")


def attempt_partials(r: DataFrame) -> DataFrame:
    """Mergeable per-attempt aggregates of a set of responses."""
    return (r.filter(F.col("player").isNotNull()).groupBy(*ATTEMPT_KEYS)
            .agg(F.max("total_points").alias("max_total"),
                 F.count("is_correct").alias("n_known"),
                 F.count_if(F.col("is_correct")).alias("n_correct"),
                 F.sum("answer_time_sec").alias("sum_time"),
                 F.count("answer_time_sec").alias("n_time")))


def merge_partials(partials: DataFrame) -> DataFrame:
    return (partials.groupBy(*ATTEMPT_KEYS)
            .agg(F.max("max_total").alias("max_total"), F.sum("n_known").alias("n_known"),
                 F.sum("n_correct").alias("n_correct"), F.sum("sum_time").alias("sum_time"),
                 F.sum("n_time").alias("n_time")))


def attempts_from_partials(p: DataFrame) -> DataFrame:
    """The attempt summary implied by stored partials."""
    return p.select(*ATTEMPT_KEYS, F.col("max_total").alias("final_score"),
                    F.col("n_known").alias("total_questions"),
                    F.col("n_correct").alias("num_correct"),
                    round2(safe_percent("n_correct", "n_known")).alias("pct_correct"),
                    F.try_divide(F.col("sum_time"), F.col("n_time").cast("double"))
                    .alias("avg_answer_time_sec"))


def current_store_version(spark: SparkSession, store: str) -> str | None:
    """The committed version that holds the most batches."""
    versions = committed_folders(spark, f"{store.rstrip('/')}/v-*")
    return versions[-1] if versions else None


def read_wide(spark: SparkSession, store: str) -> DataFrame:
    version = current_store_version(spark, store)
    if version is None:
        raise FileNotFoundError(f"no stored wide summary at {store}")
    return spark.read.parquet(f"{version}/wide").select(*S.WIDE_REPORT_COLUMNS)


def stored_batches(spark: SparkSession, store: str) -> dict[str, str]:
    """Folder of each batch's partials, by the hash of its id; a batch stored twice counts once."""
    markers = list_names(spark, f"{store.rstrip('/')}/batches/*/v-*/{SUCCESS_MARKER}")
    folders = sorted((m.rsplit("/", 1)[0] for m in markers), reverse=True)
    return {f.rsplit("/", 2)[1]: f for f in folders}


def add_batch(spark: SparkSession, store: str, batch_id: str, quiz: DataFrame, survey: DataFrame) -> None:
    """Store the partials of a batch unless they are there already."""
    key = hashlib.sha256(batch_id.encode()).hexdigest()
    if key not in stored_batches(spark, store):
        publish_table(attempt_partials(R.conform_responses(quiz, survey)), f"{store.rstrip('/')}/batches/{key}")


def refresh_wide_summary(spark: SparkSession, store: str, target: float = config.TARGET_SCORE) -> None:
    """Write a version that holds every batch stored by now, unless the current one does."""
    current, stored = current_store_version(spark, store), stored_batches(spark, store)
    merged = {r.batch for r in spark.read.parquet(f"{current}/batches").collect()} if current else set()
    new = sorted(stored.keys() - merged)
    if not new:
        return
    state = spark.read.schema(PARTIAL_SCHEMA).parquet(*[stored[key] for key in new], *([f"{current}/state"] if current else []))
    version = f"{store.rstrip('/')}/v-{len(merged) + len(new):010d}-{new_stamp()}"
    merge_partials(state).write.mode("errorifexists").parquet(f"{version}/state")
    new_state = spark.read.schema(PARTIAL_SCHEMA).parquet(f"{version}/state")
    wide = S.wide_report(attempts_from_partials(new_state), target)
    wide.write.mode("errorifexists").parquet(f"{version}/wide")
    (spark.createDataFrame([(key,) for key in sorted(merged | set(new))], "batch string")
     .coalesce(1).write.mode("errorifexists").parquet(f"{version}/batches"))
    write_marker(spark, version)


def merge_wide_summary(spark: SparkSession, store: str, batch_id: str, quiz: DataFrame,
                       survey: DataFrame, target: float = config.TARGET_SCORE) -> DataFrame:
    """Merge one batch of raw rows into the stored wide summary; returns the table.

    A batch id that was merged before changes nothing, and merges may overlap.  A merge that
    stopped half-way is completed by the next one.
    """
    add_batch(spark, store, batch_id, quiz, survey)
    refresh_wide_summary(spark, store, target)
    return read_wide(spark, store)
