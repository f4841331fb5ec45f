"""The warehouse: catalog tables that loads only ever append to.

Appends keep duplicates and never update. An append whose column names or
types differ from the target table is rejected before anything is written:
Spark would otherwise cast silently (a double appended to a bigint column is
truncated).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass import schemas
from tallgrass.sources.tables import table_path

# Rows per written file on append, so that one load becomes bounded files.
ROWS_PER_FILE = 500_000

# The column each warehouse table joins to creatures by. Tables bucketed on it
# (with the same bucket count) let the staging views deduplicate and join
# without any shuffle: a bucket scan is already hash-partitioned by the name,
# which satisfies both the DISTINCTs (the name is among their columns) and the
# join on name.
NAME_COLUMNS = {
    "creature_info": "name",
    "creature_generations": "creature_name",
    "creature_moves": "learned_by",
    "creature_habitats": "creature_name",
    "creature_base_stats": "creature_name",
}


class SchemaMismatch(ValueError):
    """An append's columns differ from the target table's."""


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database when absent, at ``location`` if given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def scratch_database(spark: SparkSession, location_root: str, prefix: str = "tallgrass") -> str:
    """A new, uniquely named database stored under ``location_root``."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    ensure_database(spark, name, f"{location_root.rstrip('/')}/{name}.db")
    return name


def _columns(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_columns(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Raise :class:`SchemaMismatch` if ``df`` has other column names or types than catalog table ``table``."""
    have, got = _columns(spark.table(table).schema), _columns(df.schema)
    if have != got:
        raise SchemaMismatch(f"append to {table} rejected: table has {have}, rows have {got}")


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that catalog table ``table`` is read from."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def append_to_table(spark: SparkSession, df: DataFrame, table: str, buckets: int | None = None) -> None:
    """Append ``df`` to catalog table ``table``, creating it when absent.

    A table created here with ``buckets`` is bucketed on its name column (see
    :data:`NAME_COLUMNS`); later appends keep the bucketing. Raises
    :class:`SchemaMismatch` when the table exists with other column names or
    types; nothing is written then.
    """
    if spark.catalog.tableExists(table):
        check_columns(spark, df, table)
        df.write.option("maxRecordsPerFile", ROWS_PER_FILE).insertInto(table)
        return
    writer = (df.write.format("parquet").option("compression", "snappy")
              .option("maxRecordsPerFile", ROWS_PER_FILE))
    base_name = table.rsplit(".", 1)[-1]
    if buckets and base_name in NAME_COLUMNS:
        writer = writer.bucketBy(buckets, NAME_COLUMNS[base_name])
    writer.saveAsTable(table)


def was_loaded(spark: SparkSession, table: str, loaded_at) -> bool:
    """Whether ``table`` already holds rows of the load stamped ``loaded_at``.

    The filter reaches the Parquet scan, where the row groups' min/max
    statistics skip every chunk of other loads.
    """
    if not spark.catalog.tableExists(table):
        return False
    return not spark.table(table).where(F.col("loaded_at") == F.lit(loaded_at)).isEmpty()


def attach_folder(spark: SparkSession, folder: str, database: str,
                  tables: tuple[str, ...] = schemas.WAREHOUSE_TABLES) -> None:
    """Register the Parquet tables of ``folder`` as external tables of ``database``.

    Nothing is copied: the catalog tables point at the folder's files, so that
    SQL views can be defined over them.
    """
    for t in tables:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{t} USING parquet "
                  f"LOCATION '{table_path(folder, t)}'")
