"""The lake: Parquet datasets on any Hadoop-compatible path, replaced by versions.

Writing never deletes. A dataset at ``path`` is a folder of versions
(``<path>/version=v<utc time>-<id>``); replacing the dataset writes a new
version, and readers take the greatest finished one, so a run that fails part-way leaves
the previous version current, and a reader never sees half of a replacement.
Old versions stay until an operator's retention policy removes them.

Tables that catalog readers use are published the same way: the rows go to a
new version folder and the catalog table is then pointed at it in one metadata
change.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


def new_version() -> str:
    """A version name that sorts after every earlier one (UTC time, then a random id)."""
    return f"v{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_dataset(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Snappy Parquet at a new ``path``; an existing path is an error."""
    df.write.mode("errorifexists").option("compression", "snappy").partitionBy(*partition_by).parquet(path)


def write_version(df: DataFrame, path: str, version: str | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Replace dataset ``path`` by ``df``: write it as a new version and return the version folder."""
    folder = f"{path.rstrip('/')}/{VERSION}={version or new_version()}"
    write_dataset(df, folder, partition_by)
    return folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, in whatever file system the path names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(at)


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished versions of dataset ``path``, oldest first.

    Spark leaves a ``_SUCCESS`` file in a folder once all of it is written. Only
    folder names are read, so a version without rows counts like any other.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    success = [n for n in names if n.startswith(f"{VERSION}=")
               and files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{n}/_SUCCESS"))]
    return sorted(n.removeprefix(f"{VERSION}=") for n in success)


def read_version(spark: SparkSession, path: str, version: str) -> DataFrame:
    """One version of dataset ``path``."""
    return spark.read.parquet(f"{path.rstrip('/')}/{VERSION}={version}")


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of dataset ``path``; unfinished versions are ignored."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no finished version of {path}")
    return read_version(spark, path, versions[-1])


def publish_version(spark: SparkSession, df: DataFrame, table: str, root: str) -> str:
    """Replace catalog table ``table`` by ``df`` in one commit.

    The rows are written to a new version folder under ``root``; only when the
    write has finished is the table created or re-pointed to that folder
    (``ALTER TABLE ... SET LOCATION``), so readers see the old rows or the new
    ones, never a mix. Returns the version folder.
    """
    version = f"{root.rstrip('/')}/{VERSION}={new_version()}"
    write_dataset(df, version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=version, source="parquet")
    return version
