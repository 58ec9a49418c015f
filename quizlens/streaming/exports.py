"""Incremental ingest of export files as they land.

The input is a stream of file rows (``path, modification_time, length,
content``): ``binaryFile`` over the landing folder, or a stored listing read
as a stream.  Each micro-batch is handled like the batch ingest: discover,
validate and decode, tag, conform.  A batch's responses and its status rows
are committed together (see :mod:`quizlens.streaming.batches`), so a file's
rows land all at once or not at all.  Paths are de-duplicated in the stream
state, so a path counts once however often it is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quizlens.plans.ingest import responses_from_decoded
from quizlens.schema import RESPONSE_COLUMNS, RESPONSE_SCHEMA
from quizlens.sources import workbooks as W
from quizlens.streaming.batches import read_batches, write_batch_outputs

BINARY_FILE_SCHEMA = ("path string, modificationTime timestamp, length bigint, "
                      "content binary")
STATUS_SCHEMA = "path string, file_name string, status string, error string, n_rows bigint"


def landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Files landing under ``folder`` (recursively), late files included."""
    return (spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("maxFileAge", "36500d")
            .load(folder)
            .select("path", F.col("modificationTime").alias("modification_time"),
                    "length", "content"))


def _process(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Decoded once per batch and reused by the three outputs; a lost cached
        # block is recomputed from the batch's own input.
        decoded = W.decode_exports(batch).persist()
        try:
            write_batch_outputs({
                "status": W.workbook_status(decoded).filter(F.col("status") != "ok"),
                "all_status": W.workbook_status(decoded),
                "responses": responses_from_decoded(decoded),
            }, f"{out}/batches", batch_id)
        finally:
            decoded.unpersist()
    return handle


def start_export_stream_ingest(files_stream: DataFrame, out: str,
                               available_now: bool = True) -> StreamingQuery:
    """Start ingesting export files from a stream of file rows into ``out``."""
    deduped = files_stream.dropDuplicates(["path"])
    writer = (deduped.writeStream.option("checkpointLocation", f"{out}/_checkpoint")
              .foreachBatch(_process(out)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_responses(spark: SparkSession, out: str) -> DataFrame:
    """All committed response rows ingested so far."""
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RESPONSE_SCHEMA.fields)
    return read_batches(spark, f"{out}/batches", "responses", ddl).select(*RESPONSE_COLUMNS)


def ingested_status(spark: SparkSession, out: str, rejected_only: bool = True) -> DataFrame:
    """Status rows of ingested files (rejected and unreadable ones by default)."""
    name = "status" if rejected_only else "all_status"
    return read_batches(spark, f"{out}/batches", name, STATUS_SCHEMA).drop("_batch_id")
