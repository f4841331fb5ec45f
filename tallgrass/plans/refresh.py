"""The dashboard table and the end-to-end refresh of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallgrass.plans.ingest import ingest_catalog_to_lake
from tallgrass.plans.load import append_load
from tallgrass.plans.questions import dashboard_answers
from tallgrass.plans.staging import publish_views
from tallgrass.sources.lake import publish_version
from tallgrass.sources.tables import Warehouse

ANSWERS_TABLE = "dashboard_answers"


def refresh_dashboard_answers(spark: SparkSession, wh: Warehouse, table: str, versions_root: str) -> DataFrame:
    """Recompute the six answers and replace catalog table ``table`` in one commit.

    Readers of ``table`` see the previous answers or the new ones, never a mix
    (see :func:`tallgrass.sources.lake.publish_version`). Returns the stored table.
    """
    publish_version(spark, dashboard_answers(spark, wh), table, versions_root)
    return spark.table(table)


def refresh_catalog(spark: SparkSession, responses: DataFrame, database: str, lake_root: str,
                    run_time, answers_root: str) -> DataFrame:
    """Ingest a crawl, append it as one load stamped ``run_time``, republish views and answers.

    1. Ingestion and validation run first; an incomplete crawl fails the run
       before anything is appended.
    2. Each raw dataset is appended to the warehouse table of the same name
       with ``loaded_at = run_time``. A rerun with the same ``run_time`` adds only
       the rows that an append stopped part-way did not bring.
    3. The staging views are republished and the dashboard answers replaced.

    Returns the stored dashboard answers.
    """
    ingest_catalog_to_lake(spark, responses, lake_root)
    append_load(spark, database, lake_root, run_time)
    publish_views(spark, database, report=False)
    return refresh_dashboard_answers(spark, Warehouse.from_database(spark, database),
                                     f"{database}.{ANSWERS_TABLE}", answers_root)
