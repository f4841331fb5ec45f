"""Keeping the current-state creature table up to date as warehouse appends arrive.

creature_info is read as a stream. Per id, Spark's state store keeps the
mergeable summary of :func:`tallgrass.plans.current.entity_summary` (the
smallest version at the latest load, the set of load times and the types per
load), so rows may arrive in any order and batching, late or repeated. Each
micro-batch merges the summaries of the ids it touched into the stored
current-state table. Merging a summary again changes nothing, so a batch that is
replayed after a stop is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallgrass.plans.current import entity_summary
from tallgrass.plans.current_tables import merge_entity_summaries, read_entities


def run_current_entities(spark: SparkSession, info_stream: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True):
    """Start the stream that merges creature_info appends into the table at ``table_path``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_entity_summaries(batch.sparkSession, batch, table_path)

    writer = (entity_summary(info_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_entities(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-state table, one row per id."""
    return read_entities(spark, table_path)
