"""Export workbooks: discover them in a file listing, validate and decode them.

The listing (from ``binaryFile`` or a stored table) has one row per file
with ``path``, ``modification_time``, ``length`` and ``content``.  Discovery
filters on names only, so the scan reads no file bytes; decoding runs as a
``mapInArrow`` job, one file per call, so files decode in parallel and a bad
file only marks its own status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quizlens import config
from quizlens.functions.kernels import DECODED_SCHEMA, decode_workbooks
from quizlens.schema import HEADER_TO_COLUMN

STATUS_COLUMNS = ("path", "file_name", "status", "error", "n_rows")
CELL_COLUMNS = ("path", "file_name", "row_no", "header", "value", "has_verdict")


def base_name(path_col: str = "path"):
    return F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)


def name_exports(files: DataFrame, token: str = config.EXPORT_NAME_TOKEN,
                 extensions=config.EXPORT_EXTENSIONS,
                 lock_prefix: str = config.LOCK_FILE_PREFIX) -> DataFrame:
    """The rows of a listing that are export workbooks, by extension, name token and lock-file prefix.

    Adds ``file_name`` and ``extension``; all other columns stay.
    """
    name = F.col("file_name")
    return (files.withColumn("file_name", base_name())
            .withColumn("extension", F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)))
            .filter(F.col("extension").isin(*extensions) & F.lower(name).contains(token.lower())
                    & ~name.startswith(lock_prefix)))


def discover_exports(files: DataFrame, **naming) -> DataFrame:
    """Names, sizes and times of the export workbooks in a listing; see :func:`name_exports`.

    Fails when no file qualifies (an eager check that reads no file bytes).
    """
    found = name_exports(files, **naming).select("path", "file_name", "extension", "length", "modification_time")
    if found.isEmpty():
        raise FileNotFoundError("no export workbook found: check the names and extensions of the files")
    return found


def decode_exports(files: DataFrame, status_only: bool = False, **naming) -> DataFrame:
    """A status row per export workbook and, unless ``status_only``, one row per filled sheet row.

    Files are decoded where they are read; no file bytes are shuffled.
    """
    todo = name_exports(files, **naming).select("path", "file_name", "extension", "content", "modification_time")
    return todo.mapInArrow(decode_workbooks(status_only), from_arrow_schema(DECODED_SCHEMA))


def workbook_status(decoded: DataFrame) -> DataFrame:
    """One status row per file: ok, not_zip, unreadable or unsupported."""
    return decoded.where("status IS NOT NULL").select(*STATUS_COLUMNS)


def workbook_cells(decoded: DataFrame) -> DataFrame:
    """One row per filled, headed cell below the header row of every readable file."""
    return (decoded.select("path", "file_name", "row_no", "has_verdict", F.explode("cells").alias("cell"))
            .select("path", "file_name", "row_no", "cell.header", "cell.value", "has_verdict"))


def sheet_rows(decoded: DataFrame, missing=config.MISSING_MARKERS) -> DataFrame:
    """Raw response rows in the table layout, one per filled sheet row.

    Text cells equal to a missing marker, or empty, become null; a row stays a response even
    if that leaves nothing in it.  Headers map to raw columns exactly (other headers are
    ignored); when a header repeats, its leftmost filled column wins.
    """
    def value(header: str) -> Column:
        return F.get(F.filter("known", lambda c: c["header"] == header), F.lit(0))["value"]

    known = F.filter("cells", lambda c: ~(c["is_text"] & c["value"].isin("", *missing)))
    return (decoded.where("row_no IS NOT NULL")
            .select("path", "file_name", "row_no", "exported_at", "has_verdict", known.alias("known"))
            .select("path", "file_name", "row_no", "exported_at", "has_verdict", *[value(h).alias(c) for h, c in HEADER_TO_COLUMN]))
