"""How many creatures any span of loads covers, from one small sketch for each load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallgrass.sources.lake import committed_versions, read_version, write_version
from tallgrass.sources.tables import Warehouse
from tallgrass.sources.warehouse import NAME_COLUMNS

#: Base-2 logarithm of a sketch's size: 16 kB for an error of about 0.8%.
LG_K = 14


def stored_sketches(spark: SparkSession, root: str) -> DataFrame | None:
    """(table_name, loaded_at, creatures) of all loads taken in at ``root``, or None before the first."""
    path = f"{root.rstrip('/')}/sketches"
    versions = [read_version(spark, path, v) for v in committed_versions(spark, path)]
    return reduce(DataFrame.unionByName, versions) if versions else None


def sketch_loads(spark: SparkSession, wh: Warehouse, root: str) -> None:
    """Store a sketch of the creature names of every table and load that has none at ``root`` yet."""
    known, new = stored_sketches(spark, root), []
    for name, table in wh.by_name().items():
        rows = table.select(F.lit(name).alias("table_name"), "loaded_at", F.col(NAME_COLUMNS[name]).alias("creature"))
        if known is not None:
            done = [r.loaded_at for r in known.where(F.col("table_name") == name).select("loaded_at").collect()]
            rows = rows.where(~F.col("loaded_at").isin(done))  # reaches the scan, which skips other loads
        new.append(rows.groupBy("table_name", "loaded_at").agg(F.hll_sketch_agg("creature", LG_K).alias("creatures")))
    write_version(reduce(DataFrame.unionByName, new), f"{root.rstrip('/')}/sketches")


def creatures_per_load_span(sketches: DataFrame) -> DataFrame:
    """Estimated distinct creatures of each table from each of its loads to each later one, both included.

    A span's sketch is that of the span one load shorter, merged with the last load's.
    """
    first = sketches.select("table_name", F.col("loaded_at").alias("first_loaded_at"))
    spans = first.join(sketches, "table_name").where("loaded_at >= first_loaded_at")
    so_far = Window.partitionBy("table_name", "first_loaded_at").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("creatures", F.lit(False)).over(so_far)
    return spans.select("table_name", "first_loaded_at", F.col("loaded_at").alias("last_loaded_at"),
                        F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("double").alias("n_creatures_est"))
