"""Ingesting the fetch log incrementally, resumable from a checkpoint.

The fetch log is read as a stream. Spark's state store keeps the current fetch
of every URL (the greatest ``fetched_at``); each micro-batch emits the URLs it
touched with their current fetch, and the sink logs, per batch, the fetch index
and the rows each of those fetches contributes to the five raw datasets and
the quarantine. A late fetch that becomes a URL's current fetch therefore
replaces the URL's earlier rows; an older one re-emits the same current fetch
and changes nothing.

When the stream has caught up, :func:`finalize_ingest` resolves the logs (each
URL's rows from the latest batch that touched it) and writes the same six
datasets as the batch ingest would over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass import schemas
from tallgrass.plans import crawl
from tallgrass.plans.ingest import QUARANTINE, IncompleteCrawl, write_run
from tallgrass.streaming.batch_log import BATCH_ID, read_log, write_batch

INDEX = "_fetch_index"
INDEX_SCHEMA = ("url string, resource string, kind string, list_name string, status int, body string, "
                "fetched_at timestamp")


def _log_root(work_root: str, name: str) -> str:
    return f"{work_root.rstrip('/')}/log/{name}"


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def run_incremental_ingest(spark: SparkSession, responses_stream: DataFrame, work_root: str,
                           checkpoint: str, available_now: bool = True):
    """Start the stream that keeps per-URL current fetches and logs their extracted rows."""
    latest = crawl.current_fetches(responses_stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The batch's current fetches are written once and reread for the six
        # outputs, instead of recomputing the stateful batch for each write.
        index_root = _log_root(work_root, INDEX)
        current = spark.read.parquet(write_batch(batch, index_root, batch_id))
        checked = crawl.checked_details(current)
        write_batch(crawl.validate_detail_documents(current), _log_root(work_root, QUARANTINE), batch_id)
        for name in schemas.RAW_DATASETS:
            write_batch(crawl.extract(checked, name, keep=("url",)), _log_root(work_root, name), batch_id)

    writer = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def finalize_ingest(spark: SparkSession, work_root: str, lake_root: str) -> DataFrame:
    """Write the six datasets from the logs; fails like the batch ingest on a failed listing.

    Returns (dataset, n_rows) counted from the written datasets.
    """
    index = read_log(spark, _log_root(work_root, INDEX), INDEX_SCHEMA)
    last = index.groupBy("url").agg(F.max(BATCH_ID).alias(BATCH_ID))
    current_index = index.join(last, ["url", BATCH_ID], "left_semi")
    failed = current_index.where((F.col("kind") == "listing") & (F.col("status") != 200))
    if not failed.isEmpty():
        raise IncompleteCrawl("listing pages failed: "
                              + ", ".join(f"{r.url} ({r.status})" for r in failed.limit(5).collect()))
    outputs = []
    for name, schema in {QUARANTINE: schemas.QUARANTINE, **schemas.RAW_DATASETS}.items():
        key = [] if name == QUARANTINE else ["url"]
        log = read_log(spark, _log_root(work_root, name), ", ".join(
            ["url string"] * bool(key) + [_ddl(schema)]))
        rows = log.join(last, ["url", BATCH_ID], "left_semi").select(*(f.name for f in schema.fields))
        outputs.append((name, rows))
    return write_run(spark, outputs, lake_root)
