"""Monitoring a crawl while it runs: fetches per hour, resource and status.

The fetch log is read as a stream. A fetch recorded twice (same url and
fetched_at) counts once. Counts are kept per one-hour window of ``fetched_at``
and emitted in update mode, so every micro-batch publishes the windows it
changed.

By default nothing is dropped: a row stored however late still counts in its
own window, and the final counts equal counting the whole log. The price is
state that grows with the number of distinct fetches (the deduplication keys);
on a cluster keep it in the RocksDB state store. With ``delay`` (for example
``"24 hours"``) a watermark bounds the state instead: deduplication keys and
windows older than the delay behind the latest fetch are evicted, and rows
arriving later than that may no longer be counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.streaming.batch_log import latest_per_key, read_log, write_batch

# The delay after which a window may be considered final, when state is bounded.
WATERMARK_DELAY = "24 hours"
OUTPUT_SCHEMA = "window_start timestamp, resource string, status int, n_fetches bigint"


def hourly_status_counts(fetches: DataFrame, delay: str | None = None) -> DataFrame:
    """Streaming (window_start, resource, status, n_fetches) from a stream of fetch-log rows."""
    rows = fetches.select("url", "fetched_at", "resource", "status")
    if delay is not None:
        rows = rows.withWatermark("fetched_at", delay)
    distinct = rows.dropDuplicates(["url", "fetched_at"])
    counts = distinct.groupBy(F.window("fetched_at", "1 hour"), "resource", "status").count()
    return counts.select(F.col("window.start").alias("window_start"), "resource", "status",
                         F.col("count").alias("n_fetches"))


def run_fetch_monitor(spark: SparkSession, fetches: DataFrame, output_root: str, checkpoint: str,
                      available_now: bool = True, delay: str | None = None):
    """Start the monitor; with ``available_now`` it processes what is there and stops.

    Returns the streaming query. Each micro-batch's updated windows go to
    ``output_root``; read the current counts with :func:`read_hourly_counts`.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output_root, batch_id)

    writer = (hourly_status_counts(fetches, delay).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """Current counts: per window, resource and status, the value of its latest update."""
    log = read_log(spark, output_root, OUTPUT_SCHEMA)
    return latest_per_key(log, ["window_start", "resource", "status"]).select(
        "window_start", "resource", "status", "n_fetches")


# Reference SQL (DuckDB): the final counts equal counting distinct fetches of the whole log.
HOURLY_FETCH_COUNTS_SQL = """
SELECT date_trunc('hour', fetched_at) AS window_start, resource, status, count(*) AS n_fetches
FROM (SELECT DISTINCT url, fetched_at, resource, status FROM api_responses)
GROUP BY 1, 2, 3
"""
