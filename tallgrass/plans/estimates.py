"""Approximate answers for dashboards where exact answers cost too much at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallgrass.operators.sketches import approx_distinct_per_group, approx_quantiles, heavy_hitters
from tallgrass.plans.current import current_base_stats
from tallgrass.plans.staging import view_rows
from tallgrass.sources.tables import Warehouse

# Quartiles and the 90th percentile.
STAT_QUANTILES = [0.25, 0.5, 0.75, 0.9]

# Moves holding at least 5% of all rows must be reported and none below 4%;
# the report threshold sits between the two, farther from either than the
# sketch's error.
HEAVY_MOVE_THRESHOLD = 0.045


def approx_learners_per_move(moves: DataFrame) -> DataFrame:
    """Estimated distinct learners per move id (HLL sketch, exact for small moves, 0.8% error beyond)."""
    return approx_distinct_per_group(moves, ["move_id"], "learned_by", "n_learners_est")


def approx_count_by_generation(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Estimated distinct creatures per generation of the generations view."""
    return approx_distinct_per_group(view_rows(spark, wh, "stg_generations"),
                                     ["creature_generation"], "creature_id", "n_creatures_est")


def approx_stat_quantiles(base_stats: DataFrame) -> DataFrame:
    """Approximate quartiles and 90th percentile of each current base stat (rank error 1e-4)."""
    return approx_quantiles(current_base_stats(base_stats), ["base_stat_name"], "base_stat", STAT_QUANTILES)


def approx_heavy_moves(moves: DataFrame) -> DataFrame:
    """Moves that dominate the moves table, with their estimated share of rows, in one pass."""
    return heavy_hitters(moves, "move_id", HEAVY_MOVE_THRESHOLD)
