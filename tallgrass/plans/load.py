"""Loading lake datasets into the warehouse, as a load run's manifest lists them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass import schemas
from tallgrass.functions.columns import table_name_from_path
from tallgrass.plans.ingest import read_lake_dataset, stamp_load
from tallgrass.sources.warehouse import append_to_table, ensure_database, was_loaded


def run_manifest(manifest: DataFrame, run_id: int | None = None) -> DataFrame:
    """The manifest rows of one run (default: the greatest run_id), with their target table."""
    chosen = F.lit(run_id) if run_id is not None else manifest.select(F.max("run_id")).scalar()
    return (manifest.where(F.col("run_id") == chosen)
            .select("run_id", "path", "requested_at", table_name_from_path("path").alias("table_name")))


def load_lake_to_warehouse(spark: SparkSession, manifest: DataFrame, database: str,
                           read_dataset: Callable[[str], DataFrame], run_id: int | None = None,
                           database_location: str | None = None, buckets: int | None = None) -> DataFrame:
    """Append every dataset of one run's manifest to the warehouse table named after its file.

    Manifest rows are applied one append each, in ``requested_at`` order; a
    path requested twice is appended twice. The rows of one append are stamped
    with the time at which it begins as ``loaded_at``. An append whose columns differ
    from its table's fails the run. ``read_dataset`` maps a manifest path to
    the lake dataset behind it. Tables created by the run are bucketed on their
    name column when ``buckets`` is given, so that the staging views over them
    run without shuffles. Returns (path, requested_at, table_name, n_rows).
    """
    ensure_database(spark, database, database_location)
    # One run's manifest is a handful of rows (one per dataset and request).
    requests = run_manifest(manifest, run_id).orderBy("requested_at", "path").collect()
    report = []
    for r in requests:
        rows = stamp_load(read_dataset(r.path), datetime.now(timezone.utc))
        n = rows.count()
        append_to_table(spark, rows, f"{database}.{r.table_name}", buckets)
        report.append((r.path, r.requested_at, r.table_name, n))
    return spark.createDataFrame(report, "path string, requested_at timestamp, table_name string, n_rows bigint")


def append_load(spark: SparkSession, database: str, lake_root: str, run_time: datetime) -> None:
    """Append all datasets of the lake's last ingest to the warehouse, stamped ``run_time``.

    A rerun with the same ``run_time`` adds only the rows that an append stopped part-way
    did not bring.
    """
    for dataset in schemas.RAW_DATASETS:
        table = f"{database}.{dataset}"
        rows = stamp_load(read_lake_dataset(spark, lake_root, dataset), run_time)
        if was_loaded(spark, table, run_time):
            there = spark.table(table).where(F.col("loaded_at") == F.lit(run_time))
            rows = rows.exceptAll(there.select(*rows.columns))
        append_to_table(spark, rows, table)
