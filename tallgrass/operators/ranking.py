"""Ties, maxima and top-k without gathering rows into one task.

A global ``rank()`` window has no partition key, so Spark moves every row into
a single task. These operators avoid that: maxima become a scalar subquery
(a partial aggregate per task, then one value) used as a filter, and top-k with
ties first finds the k-th best value with a per-task top-k, then ranks only the
distinct values at or above it, of which there are at most k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals its greatest value, ties included."""
    best = df.select(F.max(column)).scalar()
    return df.where(F.col(column) == best)


def top_k_with_ties(df: DataFrame, column: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked by ``column`` descending with equal values sharing a rank (1, 1, 3).

    Returns every row whose rank is at most ``k`` (more than ``k`` rows when
    values tie at the cut), with ``rank_col`` added. Rows with a null value are
    not ranked.

    Plan: the k-th greatest value comes from a per-task top-k
    (TakeOrderedAndProject) and is applied as a filter; the rows that pass are
    counted per distinct value (at most k values), and each value's rank is one
    plus the number of rows with a greater value. That small table is joined
    back with a broadcast, its size bounded by k.
    """
    ranked = df.where(F.col(column).isNotNull())
    cut = ranked.select(column).orderBy(F.col(column).desc()).limit(k).select(F.min(column)).scalar()
    kept = ranked.where(F.col(column) >= cut)
    per_value = kept.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(column).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        column, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col))
    return kept.join(F.broadcast(ranks), column)


def rows_at_group_max(df: DataFrame, group: list[str], column: str) -> DataFrame:
    """Rows whose ``column`` equals the greatest value of their group, ties included.

    The per-group maxima (one row per group, built with partial aggregation)
    are joined back on (group, value): no task holds a whole group, and rows
    below their group's maximum are dropped by the join.
    """
    best = df.groupBy(*group).agg(F.max(column).alias(column))
    return df.join(best, [*group, column], "left_semi")


