"""Warehouse tables laid out by creature, so that looking one up reads little of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.sources.tables import Warehouse
from tallgrass.sources.warehouse import NAME_COLUMNS

#: A table gets a file for each so many rows, and at least so many files.
ROWS_PER_FILE, LEAST_FILES = 2_000_000, 16


def cluster_by_creature(warehouse: Warehouse, root: str, rows_per_file: int = ROWS_PER_FILE, least_files: int = LEAST_FILES) -> None:
    """Write every table to ``root/<table>``, sorted by creature name and cut into ranges of it.

    File and row-group statistics then rule out nearly all of a table for one name, and
    a Bloom filter rules out the rest for names that no table has. The load time is
    part of the order, so a creature with very many rows spans several tasks and files.
    """
    for name, table in warehouse.by_name().items():
        order = [NAME_COLUMNS[name], "loaded_at", F.xxhash64(*table.columns)]
        n_files = max(least_files, -(-table.count() // rows_per_file))
        (table.repartitionByRange(n_files, *order).sortWithinPartitions(*order).write
         .option(f"parquet.bloom.filter.enabled#{NAME_COLUMNS[name]}", True).parquet(f"{root}/{name}"))


def clustered_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables that ``cluster_by_creature`` wrote to ``root``."""
    return {name: spark.read.parquet(f"{root}/{name}") for name in NAME_COLUMNS}


def creature_rows(spark: SparkSession, root: str, creature: str) -> dict[str, DataFrame]:
    """The rows of one creature in each clustered table; the name is compared by the scan."""
    return {name: table.where(F.col(NAME_COLUMNS[name]) == creature) for name, table in clustered_tables(spark, root).items()}


def lookup_cost(spark: SparkSession, warehouse: Warehouse, root: str) -> DataFrame:
    """How many rows stand in the files that a lookup of one creature must open, before and after clustering.

    Returns a row for each table that has creatures: (table_name, n_creatures,
    n_rows, n_files, rows_per_lookup_before, rows_per_lookup), the last two as means
    over all creatures. ``n_files`` counts the clustered files that hold rows.
    """
    held = reduce(DataFrame.unionByName, [
        table.groupBy(F.lit(name).alias("table_name"), F.lit(clustered).alias("clustered"),
                      F.col("_metadata.file_path").alias("file"), F.col(NAME_COLUMNS[name]).alias("creature")).agg(F.count("*").alias("n"))
        for clustered, tables in ((False, warehouse.by_name()), (True, clustered_tables(spark, root)))
        for name, table in tables.items()])
    layout = ["table_name", "clustered"]
    files = held.groupBy(*layout, "file").agg(F.sum("n").alias("file_rows"))
    totals = files.groupBy(*layout).agg(F.sum("file_rows").alias("n_rows"), F.count("*").alias("n_files"))
    reached = (held.where("creature IS NOT NULL").join(files, [*layout, "file"]).groupBy(*layout)
               .agg(F.count_distinct("creature").alias("n_creatures"), F.sum("file_rows").alias("reached")))
    costs = totals.join(reached, layout).withColumn("rows_per_lookup", F.col("reached") / F.col("n_creatures"))
    after = [F.max(F.when(F.col("clustered"), F.col(c))).alias(c) for c in ("n_creatures", "n_rows", "n_files")]
    return costs.groupBy("table_name").agg(
        *after, F.max(F.when(~F.col("clustered"), F.col("rows_per_lookup"))).alias("rows_per_lookup_before"),
        F.max(F.when(F.col("clustered"), F.col("rows_per_lookup"))).alias("rows_per_lookup"))
