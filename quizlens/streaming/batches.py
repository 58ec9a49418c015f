"""Exactly-once micro-batch output without deleting anything.

``foreachBatch`` may run a batch id again after a failure.  Every run writes
into its own attempt folder ``{base}/batch-{id}/attempt-{stamp}`` and commits
it with a marker once all of its outputs are complete.  Readers take, for
every batch id, one committed attempt (the newest), so a replayed batch is
neither lost nor counted twice, and an interrupted attempt is never read.

Update-mode outputs (one row per changed key and batch) are compacted every
few batches into a snapshot ``{base}/snapshot-{id}/attempt-{stamp}`` holding
the newest row per key up to that batch; readers combine the newest committed
snapshot with the batches after it, so reading cost does not grow with the
number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.sinks.storage import _fs, committed_folders, new_stamp, write_marker

BATCH_COL = "_batch_id"


def attempt_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch-{batch_id:012d}/attempt-{new_stamp()}"


def write_batch_outputs(outputs: dict[str, DataFrame], base: str, batch_id: int) -> str:
    """Write several outputs of one micro-batch and commit them together."""
    folder = attempt_folder(base, batch_id)
    spark = None
    for name, df in outputs.items():
        spark = df.sparkSession
        (df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
         .write.mode("errorifexists").parquet(f"{folder}/{name}"))
    write_marker(spark, folder)
    return folder


def batch_writer(base: str, name: str = "rows", keys: list[str] | None = None,
                 compact_every: int | None = None,
                 schema: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch as one committed attempt.

    For update-mode output (``keys`` given), every ``compact_every`` batches
    the newest row per key is also written as a snapshot, so readers never
    need more than one snapshot and the batches after it.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch_outputs({name: df}, base, batch_id)
        if keys and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(df.sparkSession, base, name, schema, keys, batch_id)
    return write


def _batch_number(folder: str) -> int:
    return int(folder.rsplit("/", 2)[-2].split("-", 1)[1])


def _newest_attempts(folders: list[str]) -> dict[int, str]:
    chosen: dict[int, str] = {}
    for folder in folders:
        n = _batch_number(folder)
        if n not in chosen or folder > chosen[n]:
            chosen[n] = folder
    return chosen


def committed_attempts(spark: SparkSession, base: str, after: int = -1) -> list[str]:
    """One committed attempt folder per batch id (the newest), for ids above ``after``."""
    chosen = _newest_attempts(
        committed_folders(spark, f"{base.rstrip('/')}/batch-*/attempt-*"))
    return [chosen[b] for b in sorted(chosen) if b > after]


def latest_snapshot(spark: SparkSession, base: str) -> tuple[int, str | None]:
    """(batch id covered, folder) of the newest committed snapshot, or (-1, None)."""
    chosen = _newest_attempts(
        committed_folders(spark, f"{base.rstrip('/')}/snapshot-*/attempt-*"))
    if not chosen:
        return -1, None
    upto = max(chosen)
    return upto, chosen[upto]


def read_batches(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    """All committed micro-batch rows of one output, with their batch id."""
    folders = committed_attempts(spark, base)
    if not folders:
        return spark.createDataFrame([], f"{schema}, {BATCH_COL} bigint")
    return spark.read.parquet(*[f"{f}/{name}" for f in folders])


def latest_per_key(updates: DataFrame, keys: list[str], keep_batch: bool = False) -> DataFrame:
    """For update-mode output: each key's row from its newest batch."""
    values = [c for c in updates.columns if c not in keys and c != BATCH_COL]
    carried = values + ([BATCH_COL] if keep_batch else [])
    newest = F.max_by(F.struct(*carried), F.col(BATCH_COL))
    return updates.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")


def read_current(spark: SparkSession, base: str, name: str, schema: str,
                 keys: list[str], keep_batch: bool = False) -> DataFrame:
    """Newest row per key: the latest snapshot plus the batches written after it."""
    upto, snap = latest_snapshot(spark, base)
    parts = [spark.read.parquet(f"{snap}/{name}")] if snap else []
    parts += [spark.read.parquet(f"{f}/{name}")
              for f in committed_attempts(spark, base, after=upto)]
    if not parts:
        updates = spark.createDataFrame([], f"{schema}, {BATCH_COL} bigint")
    else:
        updates = parts[0]
        for p in parts[1:]:
            updates = updates.unionByName(p)
    return latest_per_key(updates, keys, keep_batch)


def compact(spark: SparkSession, base: str, name: str, schema: str, keys: list[str],
            upto: int) -> str:
    """Write the newest row per key up to batch ``upto`` as a committed snapshot."""
    current = read_current(spark, base, name, schema, keys, keep_batch=True)
    folder = f"{base.rstrip('/')}/snapshot-{upto:012d}/attempt-{new_stamp()}"
    current.write.mode("errorifexists").parquet(f"{folder}/{name}")
    write_marker(spark, folder)
    return folder


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table ``{folder}/{name}.parquet`` (file or folder) read as a stream."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


__all__ = ["BATCH_COL", "batch_writer", "committed_attempts", "compact", "latest_per_key",
           "read_batches", "read_current", "stream_table", "write_batch_outputs"]
