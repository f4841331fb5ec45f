"""Loads that may not simply be appended: one that replaces a bad load, and one that a broken crawl must not reach.

Both ingest and validate the crawl first. Both may stop at any point: started again, they
bring every table to the same state as a run without a stop.
"""

from __future__ import annotations

from datetime import datetime
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallgrass import schemas
from tallgrass.plans.ingest import ingest_catalog_to_lake, read_lake_dataset, stamp_load
from tallgrass.plans.load import append_load
from tallgrass.sources.lake import committed_versions, publish_version, read_dataset, write_version
from tallgrass.sources.warehouse import check_columns, table_location

# What a table knows of the catalog: rows equal in these columns are one fact, whatever its values are.
FACTS = {
    "creature_info": ("id",),
    "creature_base_stats": ("id", "base_stat_name"),
    "creature_moves": ("learned_by", "move_id"),
    "creature_generations": ("generation_name", "creature_name"),
    "creature_habitats": ("habitat", "creature_name"),
}


class NothingLoaded(ValueError):
    """A table has no load that could be replaced."""


def replace_latest_load(spark: SparkSession, responses: DataFrame, database: str, root: str) -> DataFrame:
    """Put a crawl in place of the latest load of every warehouse table of ``database``.

    A table's latest load is its rows with the greatest ``loaded_at``; the ingested rows are
    stamped with that time. Earlier loads stay as they are, repeated rows included.

    1. The crawl is ingested to ``root``; an incomplete one fails before any table changes.
    2. Which load each table loses is written down. A run started again with the same
       ``root`` keeps to that, even if a table has had its load replaced already by an
       empty one, and leaves out the tables that were done.
    3. Each table's new rows are written beside the old ones. Then the tables are pointed to
       them one by one, each in a single metadata change; a reader sees a table as it was or
       as it will be.

    Returns (table_name, loaded_at, n_removed, n_added, n_rows), as first decided.
    """
    root, plan = root.rstrip("/"), f"{root.rstrip('/')}/plan"
    if not committed_versions(spark, plan):
        ingest_catalog_to_lake(spark, responses, f"{root}/lake")
        write_version(_planned(spark, database, f"{root}/lake").coalesce(1), plan)
    report = read_dataset(spark, plan)
    for table in report.collect():  # one row for each warehouse table
        name, versions = f"{database}.{table.table_name}", f"{root}/tables/{table.table_name}"
        if f"{urlparse(versions).path}/" in table_location(spark, name):
            continue
        kept = spark.table(name).where(~F.col("loaded_at").eqNullSafe(F.lit(table.loaded_at)))
        added = stamp_load(read_lake_dataset(spark, f"{root}/lake", table.table_name), table.loaded_at)
        publish_version(spark, kept.unionByName(added), name, versions)
    return report


def _planned(spark: SparkSession, database: str, lake_root: str) -> DataFrame:
    plans = []
    for table in schemas.WAREHOUSE_TABLES:
        loads = spark.table(f"{database}.{table}").groupBy("loaded_at").agg(F.count("*").alias("n"))
        latest = loads.agg(F.max_by("n", "loaded_at").alias("n_removed"), F.max("loaded_at").alias("loaded_at"), F.sum("n").alias("n")).first()
        if latest.loaded_at is None:
            raise NothingLoaded(f"{database}.{table} has no load to replace")
        added = read_lake_dataset(spark, lake_root, table)
        check_columns(spark, stamp_load(added, latest.loaded_at), f"{database}.{table}")
        n_added = added.count()
        plans.append((table, latest.loaded_at, latest.n_removed, n_added, latest.n - latest.n_removed + n_added))
    return spark.createDataFrame(plans, "table_name string, loaded_at timestamp, n_removed bigint, n_added bigint, n_rows bigint")


def _count_lost(latest: DataFrame, ingested: DataFrame, columns: tuple[str, ...]) -> Row:
    """Facts of the latest load, and how many of them the ingested rows lack, as one row."""
    marked = latest.select(*columns, F.lit(True).alias("was")).unionByName(ingested.select(*columns, F.lit(False).alias("was")))
    facts = marked.groupBy(*columns).agg(F.bool_or("was").alias("was"), F.bool_and("was").alias("lost"))
    return facts.agg(F.count_if("was").alias("n_latest"), F.count_if("lost").alias("n_lost")).first()


def append_load_if_complete(spark: SparkSession, responses: DataFrame, database: str, lake_root: str, run_time: datetime,
                            max_lost_percent: float = 5) -> DataFrame:
    """Append a crawl as one load stamped ``run_time``, unless a table would lose too many facts.

    A table is complete if at most ``max_lost_percent`` of the facts (see :data:`FACTS`) of
    its latest load before ``run_time`` are missing from the ingested rows. Only if all five
    are, all five are appended. Started again with the same ``run_time``, the job appends
    what is missing. Returns (table_name, n_latest, n_lost, n_rows, complete, appended).
    """
    ingest_catalog_to_lake(spark, responses, lake_root)
    report = []
    for table in schemas.WAREHOUSE_TABLES:
        earlier = spark.table(f"{database}.{table}").where(F.col("loaded_at") < F.lit(run_time))
        latest = earlier.where(F.col("loaded_at") == F.lit(earlier.agg(F.max("loaded_at")).first()[0]))
        ingested = read_lake_dataset(spark, lake_root, table)
        facts = _count_lost(latest, ingested, FACTS[table])
        report.append((table, facts.n_latest, facts.n_lost, ingested.count(), 100 * facts.n_lost <= max_lost_percent * facts.n_latest))
    appended = all(complete for *_, complete in report)
    if appended:
        append_load(spark, database, lake_root, run_time)
    return spark.createDataFrame([(*row, appended) for row in report],
                                 "table_name string, n_latest bigint, n_lost bigint, n_rows bigint, complete boolean, appended boolean")
