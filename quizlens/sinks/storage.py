"""Shared storage: the cluster's shared folder and atomically published tables.

A published table is a set of version folders ``{base}/v-{millis}-{id}/``.
Spark's job commit writes ``_SUCCESS`` into a version folder only after all
of its data files are in place, so readers take the newest version that has
the marker: they see either the previous complete version or the new complete
one, never a partial write, and nothing has to be deleted to replace a table.
File-system calls go through Hadoop's ``FileSystem`` so they work on any
storage the session can reach.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a folder all executors can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job inside the shared folder."""
    return f"{shared_folder(spark)}/{job}/run-{new_stamp()}"


def new_stamp() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a Hadoop glob pattern (empty if none)."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [str(s.getPath().toString()) for s in found]


class ListedFile(NamedTuple):
    root: str
    path: str
    length: int
    modified: datetime


def list_files(spark: SparkSession, root: str) -> list[ListedFile]:
    """Every file below a folder, whatever its name and size."""
    fs, p = _fs(spark, root)
    base = str(fs.getFileStatus(p).getPath().toString())
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        found.append(ListedFile(base, str(f.getPath().toString()), int(f.getLen()),
                                datetime.fromtimestamp(f.getModificationTime() / 1000)))
    return found


def new_version_path(base: str) -> str:
    return f"{base.rstrip('/')}/v-{new_stamp()}"


def publish_table(df: DataFrame, base: str, partition_by: tuple[str, ...] = (),
                  fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` as a new complete version of the table at ``base``."""
    version = new_version_path(base)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    return version


def current_version(spark: SparkSession, base: str) -> str | None:
    """The newest committed version folder of a published table."""
    markers = list_names(spark, f"{base.rstrip('/')}/v-*/{SUCCESS_MARKER}")
    if not markers:
        return None
    return max(m.rsplit("/", 1)[0] for m in markers)


def read_published(spark: SparkSession, base: str, fmt: str = "parquet",
                   options: dict | None = None, schema=None) -> DataFrame:
    """The current complete version of a published table.

    Give ``schema`` for partitioned tables so partition values keep their
    types (a session '03' stays text).
    """
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no published table at {base}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version)


COMMIT_MARKER = "_COMMITTED"


def write_marker(spark: SparkSession, folder: str, name: str = COMMIT_MARKER) -> None:
    """Create an empty marker file that commits everything written under ``folder``."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/{name}")
    fs.create(p, False).close()


def committed_folders(spark: SparkSession, pattern: str,
                      marker: str = COMMIT_MARKER) -> list[str]:
    """Folders matching ``pattern`` that hold the commit marker, sorted by name."""
    found = list_names(spark, f"{pattern.rstrip('/')}/{marker}")
    return sorted(m.rsplit("/", 1)[0] for m in found)


def write_and_read(df: DataFrame, base: str) -> DataFrame:
    """Publish ``df`` at ``base`` and read back that very version, column types kept.

    Later steps start from the files, and Spark knows the table's real size when it plans a join.
    """
    return df.sparkSession.read.schema(df.schema).parquet(publish_table(df, base))
