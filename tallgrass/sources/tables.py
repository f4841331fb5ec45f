"""Reading a folder that holds one Parquet table per name.

A folder of tables (``<folder>/<name>.parquet``, a file or a directory) is how
crawls and warehouse exports are handed between jobs. Reads are lazy: Catalyst
prunes columns and pushes filters into the Parquet scan of whatever a query uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallgrass import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` as a file stream.

    New files that appear under the table's path (a directory of part files,
    or the single file itself) are picked up batch by batch. The schema is
    taken from the table as it is now, since streams need a fixed schema.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob makes the file source accept a single-file table as well as a
    # directory of part files.
    return reader.parquet(path + "*")


@dataclass(frozen=True)
class Warehouse:
    """The five warehouse tables as DataFrames, every load appended."""

    info: DataFrame
    generations: DataFrame
    moves: DataFrame
    habitats: DataFrame
    base_stats: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Warehouse":
        return cls(*(read_table(spark, folder, t) for t in schemas.WAREHOUSE_TABLES))

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> "Warehouse":
        return cls(*(spark.table(f"{database}.{t}") for t in schemas.WAREHOUSE_TABLES))

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(schemas.WAREHOUSE_TABLES,
                        (self.info, self.generations, self.moves, self.habitats,
                         self.base_stats)))
