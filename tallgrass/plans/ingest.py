"""Ingesting one crawl into the lake: the five raw datasets and a quarantine.

The fetch log is reduced to current fetches and their bodies are decoded once; the
decoded documents are kept (memory, spilling to disk) for the six writes that follow,
and losing an executor only recomputes its lost blocks from the log. The run fails before writing anything when a listing
page's current fetch did not succeed, since the crawl is then incomplete.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass import schemas
from tallgrass.plans import crawl
from tallgrass.plans.crawl import (
    BASE_STAT_ROWS_SQL, CREATURE_TYPE_ROWS_SQL, DETAIL_REJECTIONS_SQL, GENERATION_SPECIES_ROWS_SQL,
    HABITAT_SPECIES_ROWS_SQL, MOVE_LEARNER_ROWS_SQL)
from tallgrass.sources.lake import committed_versions, new_version, read_version, write_version

QUARANTINE = "quarantine"
# The reports of finished runs; a run's datasets count from when its report is written.
RUNS = "ingest_runs"


class IncompleteCrawl(RuntimeError):
    """A listing page's current fetch failed, so the crawl does not list every document."""


def check_listings(current: DataFrame) -> None:
    failed = crawl.failed_listing_pages(current)
    if not failed.isEmpty():
        sample = [f"{r.url} ({r.status})" for r in failed.limit(5).collect()]
        raise IncompleteCrawl("listing pages failed: " + ", ".join(sample))


def ingest_catalog_to_lake(spark: SparkSession, responses: DataFrame, lake_root: str) -> DataFrame:
    """Write the five raw datasets and the quarantine of one crawl under ``lake_root``.

    Every run replaces all datasets together; read them with :func:`read_lake_dataset`.
    The quarantine, the current detail fetches that cannot be extracted with
    their reason, is written first. Returns (dataset, n_rows) counted from the
    written data.
    """
    check_listings(crawl.current_fetches(responses, ("resource", "kind", "status")))
    checked = crawl.checked_details(crawl.current_fetches(responses)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = [(QUARANTINE, crawl.rejected_details(checked))]
        outputs += [(name, crawl.extract(checked, name)) for name in schemas.RAW_DATASETS]
        return write_run(spark, outputs, lake_root)
    finally:
        checked.unpersist()


def write_run(spark: SparkSession, outputs: list[tuple[str, DataFrame]], lake_root: str) -> DataFrame:
    """Write all datasets of one run as one version, and then the run's report.

    Readers keep to the last run with a report, so they see all datasets of a run
    or none. Returns the report (dataset, n_rows), counted from the written data.
    """
    version, report = new_version(), []
    for name, df in outputs:
        folder = write_version(df, lake_dataset_path(lake_root, name), version)
        report.append((name, spark.read.parquet(folder).count()))
    counts = spark.createDataFrame(report, "dataset string, n_rows bigint")
    write_version(counts.coalesce(1), lake_dataset_path(lake_root, RUNS), version)
    return counts


def lake_dataset_path(lake_root: str, dataset: str) -> str:
    return f"{lake_root.rstrip('/')}/{dataset}"


def read_lake_dataset(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame:
    """One dataset of the lake, as the last finished run wrote it."""
    runs = committed_versions(spark, lake_dataset_path(lake_root, RUNS))
    if not runs:
        raise FileNotFoundError(f"no finished ingest in {lake_root}")
    return read_version(spark, lake_dataset_path(lake_root, dataset), runs[-1])


def stamp_load(df: DataFrame, loaded_at) -> DataFrame:
    """A raw dataset as a warehouse append: the load time added as ``loaded_at``."""
    return df.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))


# Reference SQL (DuckDB): the report of an ingest, counted from the extraction readings.

INGEST_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS n_rows FROM ({sql})" for name, sql in (
        (QUARANTINE, DETAIL_REJECTIONS_SQL),
        ("creature_info", CREATURE_TYPE_ROWS_SQL),
        ("creature_generations", GENERATION_SPECIES_ROWS_SQL),
        ("creature_moves", MOVE_LEARNER_ROWS_SQL),
        ("creature_habitats", HABITAT_SPECIES_ROWS_SQL),
        ("creature_base_stats", BASE_STAT_ROWS_SQL)))
