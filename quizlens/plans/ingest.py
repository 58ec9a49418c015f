"""Ingest jobs: exports to the typed response table, and shareable copies of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.operators import responses as R
from quizlens.schema import RESPONSE_COLUMNS, RESPONSE_SCHEMA
from quizlens.sinks.storage import publish_table, read_published
from quizlens.sources import workbooks as W


def responses_from_decoded(decoded: DataFrame) -> DataFrame:
    """Typed responses from decoded workbooks (file name as the base name)."""
    return R.conform_raw(W.sheet_rows(decoded), has_verdict=F.coalesce(F.col("has_verdict"), F.lit(False)))


def export_folder_ingest(files: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Find, validate and decode export workbooks into the typed response table.

    ``files`` is a listing of the export folder (``read_export_folder`` or a
    stored listing).  Files are decoded once; the decoded rows are written
    to ``{out}/decoded`` so the status table and the response table are both
    derived from that one pass.  Rejected and unreadable files are written
    to ``{out}/status``, responses to ``{out}/responses``.  Returns
    (responses, status) read back from the published tables.
    """
    spark = files.sparkSession
    W.discover_exports(files)  # fails early if there is no workbook
    decoded = W.decode_exports(files)
    publish_table(decoded, f"{out}/decoded")
    decoded = read_published(spark, f"{out}/decoded")
    publish_table(W.workbook_status(decoded).filter(F.col("status") != "ok"), f"{out}/status")
    publish_table(responses_from_decoded(decoded), f"{out}/responses")
    return read_published(spark, f"{out}/responses"), read_published(spark, f"{out}/status")


def response_table_ingest(quiz: DataFrame, survey: DataFrame, out: str) -> DataFrame:
    """Conform both response tables, check required columns, publish partitioned.

    The table is partitioned by session and timepoint; a rerun publishes a
    new complete version, so readers never see a partly written table.
    """
    R.check_required_columns(quiz, survey)
    r = R.conform_responses(quiz, survey)
    # Rebalance on the partition columns: AQE splits a hot session and coalesces small
    # ones, so each (session, timepoint) folder gets a few well-sized files.
    balanced = r.hint("rebalance", "session", "timepoint")
    publish_table(balanced, out, partition_by=("session", "timepoint"))
    return read_published(r.sparkSession, out, schema=RESPONSE_SCHEMA).select(*RESPONSE_COLUMNS)


def pseudonymized_export(quiz: DataFrame, survey: DataFrame, out: str, salt: str = "",
                         length: int = 10) -> DataFrame:
    """Publish the typed responses with players replaced by one-way pseudonyms."""
    r = R.pseudonymize(R.conform_responses(quiz, survey), "player", salt, length)
    publish_table(r, out)
    return read_published(r.sparkSession, out).select(*RESPONSE_COLUMNS)


def read_responses(spark: SparkSession, base: str) -> DataFrame:
    """The current version of a published response table."""
    return read_published(spark, base, schema=RESPONSE_SCHEMA).select(*RESPONSE_COLUMNS)
