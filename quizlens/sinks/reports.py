"""Report files: headed CSV files and the numbered question list.

Reports are published as versions (see :mod:`quizlens.sinks.storage`): a
rerun adds a new complete version that readers switch to, so the previous
report is never half-overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.functions.kernels import split_question_list
from quizlens.sinks.storage import publish_table

# CSV options: quote with '"' and escape quotes by doubling; keep spaces; nulls
# as empty fields and empty strings as "" so the two stay apart.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


# Reading back: an unquoted empty field is null, a quoted "" is an empty string.
# The reader maps unquoted empty fields to its null marker, so a marker that can
# never occur in text keeps the two apart.
CSV_READ_OPTIONS = dict(CSV_OPTIONS, nullValue="\u0000", emptyValue="", multiLine="true")


def write_csv_report(df: DataFrame, base: str, order_by: tuple = (),
                     single_file: bool = False) -> str:
    """Publish a headed CSV report in the given row order; returns the version folder.

    Ordered output is range-partitioned by the sort, so part files follow one
    another in order.  ``single_file`` is for reports of bounded size (KPI
    table, top words): one task writes them.
    """
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    return publish_table(out, base, fmt="csv", options=CSV_OPTIONS)


def read_csv_report(spark, version: str) -> DataFrame:
    """Read a written CSV report back as strings (header row removed)."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(version)


def write_question_list(lines: DataFrame, base: str) -> str:
    """UTF-8 text: each catalogue line followed by one empty line, in n order."""
    text = (lines.orderBy("n").select(F.concat(F.col("line"), F.lit("\n")).alias("value")))
    return publish_table(text, base, fmt="text", options={"lineSep": "\n"})


def read_question_list(spark, version: str) -> DataFrame:
    """The written list as ``n``, ``question`` and ``line``; questions come back as they were stored."""
    return spark.read.text(version, wholetext=True).mapInPandas(split_question_list, "n int, question string, line string")
