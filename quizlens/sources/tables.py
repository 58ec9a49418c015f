"""Readers of the raw response tables.

Both export layouts are stored as Parquet tables of raw text columns:
``quiz_sheets`` (quiz-report exports, with a verdict column) and
``survey_sheets`` (survey-only exports, without one).  Readers return the
tables untouched; typing happens in :mod:`quizlens.operators.responses`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.sinks.storage import list_files

QUIZ_TABLE = "quiz_sheets"
SURVEY_TABLE = "survey_sheets"
EXPORT_FILES_TABLE = "export_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_response_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The quiz and survey response tables of a folder."""
    return read_table(spark, folder, QUIZ_TABLE), read_table(spark, folder, SURVEY_TABLE)


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """A stored listing of export files: path, modification_time, length, content."""
    return read_table(spark, folder, EXPORT_FILES_TABLE)


def read_export_folder(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` recursively, with its bytes.

    Returns the same columns as a stored export listing.  Names and sizes are listed once;
    bytes are read lazily by the tasks that decode them.  Spark's readers pass over empty
    files and names that begin with '.' or '_'.  Those are added from the listing, hidden
    ones with null content, so that every file can be reported on.
    """
    columns = "path string, modification_time timestamp, length bigint, content binary"
    shown = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))
    left_out = [f for f in list_files(spark, root)
                if f.length == 0 or any(part[:1] in "._" for part in f.path[len(f.root):].split("/") if part)]
    if not left_out:
        return shown
    return shown.union(spark.createDataFrame(
        [(f.path, f.modified, f.length, b"" if f.length == 0 else None) for f in left_out], columns))
