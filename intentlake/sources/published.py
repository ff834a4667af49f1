"""Published tables: whole versions, of which readers see the newest finished one.

A version is a folder that holds one or more tables, and is never changed once it is finished. The last thing written to
it is an empty marker; a version without one does not exist for readers. So a reader during a rerun, or after a run that
died, gets one whole version, and all tables of a version belong together. Creating one small file is atomic on every
file system, so nothing is renamed. Older versions stay until someone removes them, and readers of them are not disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from intentlake.session import checkpoint_dir

_MARKER = "_FINISHED"


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _versions(spark: SparkSession, path: str, marker: str = "") -> list[str]:
    """Names of all versions, oldest first; with a marker, only those that hold it."""
    files, target = _file_system(spark, f"{path.rstrip('/')}/version-*{marker and '/' + marker}")
    found = [status.getPath() for status in files.globStatus(target) or []]
    return sorted((p.getParent() if marker else p).getName() for p in found)


def published_path(spark: SparkSession, job: str) -> str:
    """Where the named queries publish the tables of a job, in the session's shared folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/published/{job}"


class Version:
    """One version of published tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write one table of an unfinished version; gives the table as written."""
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{name}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[Version]:
    """A version to write tables to, which readers see when the block ends without an error."""
    known = _versions(spark, path)
    number = int(known[-1].split("-")[1]) + 1 if known else 1
    version = Version(spark, f"{path.rstrip('/')}/version-{number:09d}-{uuid.uuid4().hex}")
    yield version
    files, marker = _file_system(spark, f"{version.path}/{_MARKER}")
    files.create(marker, False).close()


def latest_version(spark: SparkSession, path: str) -> Version:
    """The newest finished version; keep it to read several tables that belong together."""
    finished = _versions(spark, path, _MARKER)
    if not finished:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return Version(spark, f"{path.rstrip('/')}/{finished[-1]}")
