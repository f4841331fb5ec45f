"""Joining a large table with a small, derived one.

A broadcast is only safe when the small side's size is known. A derived table
(for example one row per stat name or per generation) is usually tiny, but its
size is not declared anywhere; these helpers check it before deciding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrass.session import checkpoint_root

# Largest row count of a derived table that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def sized_for_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The table is checkpointed to the session's shared checkpoint folder (which
    cuts its lineage and survives executor loss) and counted there. Beyond the
    bound it is returned unmarked, and the join it takes part in shuffles both
    sides as usual, with adaptive execution splitting skewed partitions.
    """
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    if stored.count() <= max_rows:
        return F.broadcast(stored)
    return stored
