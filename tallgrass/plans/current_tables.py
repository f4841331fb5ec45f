"""Stored current-state tables that loads are merged into.

Each table is a versioned dataset of the lake. A merge reads the newest version,
updates the keys that the new rows change, inserts new keys, deletes none, and
writes the result as the next version; readers keep to the previous one until it
is finished. Merging is idempotent and its order does not matter, so a repeated
or late load is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallgrass.plans import current
from tallgrass.sources.lake import committed_versions, read_dataset, read_version, write_version


def merge_entity_summaries(spark: SparkSession, summaries: DataFrame, path: str) -> DataFrame:
    """Merge per-id summaries (see :func:`current.entity_summary`) into the creature table at ``path``.

    The table holds the columns of :func:`current.upsert_current_entities` and
    ``loads``, the load times of each id. Returns the table as :func:`read_entities` does.
    """
    versions = committed_versions(spark, path)
    if versions:
        stored = current.summary_of_current(read_version(spark, path, versions[-1]))
        summaries = current.merge_entity_summaries(stored, summaries)
    write_version(current.current_entities_from_summary(summaries, keep=("loads",)), path)
    return read_entities(spark, path)


def merge_entities(spark: SparkSession, info: DataFrame, path: str) -> DataFrame:
    """Merge creature_info rows of any loads into the creature table at ``path``; returns the table."""
    return merge_entity_summaries(spark, current.entity_summary(info), path)


def read_entities(spark: SparkSession, path: str) -> DataFrame:
    """The current creatures of the table at ``path``, one row per id."""
    return read_dataset(spark, path).drop("loads")


def merge_base_stats(spark: SparkSession, base_stats: DataFrame, path: str) -> DataFrame:
    """Merge creature_base_stats rows of any loads into the stat table at ``path``; returns the table.

    The table's own rows are rows of a load, so reducing them together with the new ones merges them.
    """
    versions = committed_versions(spark, path)
    if versions:
        stored = read_version(spark, path, versions[-1])
        base_stats = stored.unionByName(base_stats.select(*stored.columns))
    write_version(current.current_base_stats(base_stats), path)
    return read_dataset(spark, path)
