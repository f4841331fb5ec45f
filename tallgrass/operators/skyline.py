"""Points that no other point beats in all columns (the skyline, or Pareto front)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrass.session import checkpoint_root

# Points compared at once in a task, on either side.
BLOCK_POINTS = 2048


def _beaten(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which ``points`` are at most as high as another, different one of ``others`` in every column.

    The first of ``others`` should be strong: few are tried at first, and beaten points are not compared again.
    """
    found = np.zeros(len(points), dtype=bool)
    start, step = 0, 32
    while start < len(others):
        rivals = others[start:start + step]
        start, step = start + step, min(2 * step, BLOCK_POINTS)
        open_rows = np.flatnonzero(~found)
        for rows in np.array_split(open_rows, len(open_rows) // BLOCK_POINTS + 1):
            at_least = np.ones((len(rows), len(rivals)), dtype=bool)
            higher = np.zeros_like(at_least)
            for column in range(points.shape[1]):
                mine, theirs = points[rows, column][:, None], rivals[:, column][None, :]
                at_least &= theirs >= mine
                higher |= theirs > mine
            found[rows] = (at_least & higher).any(axis=1)
    return found


def _unbeaten_of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    kept = None
    for batch in batches:
        points = batch if kept is None else pd.concat([kept, batch])
        # Points with great sums beat most others, so they go first.
        points = points.iloc[np.argsort(-points.sum(axis=1).to_numpy(), kind="stable")]
        values = points.to_numpy()
        kept = points[~_beaten(values, values)]
    if kept is not None:
        yield kept


def unbeaten(points: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The rows of ``points`` that no other row beats in ``columns`` (whole numbers).

    A row is beaten by one that is at least as high in every column and higher in
    one; rows with equal values do not beat each other. Rows with a null in
    ``columns`` are left out and beat nothing.

    Every partition first drops what its own points beat. The rest are compared
    in pairs of blocks, so no task holds more than two blocks of them.
    """
    checkpoint_root(points.sparkSession)
    whole = points.dropna(subset=list(columns))
    values = whole.select(*columns).distinct()
    candidates = values.mapInPandas(_unbeaten_of_partition, values.schema).checkpoint()
    blocks = candidates.count() // BLOCK_POINTS + 1
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int")
    mine = candidates.select(*columns, block.alias("block"), all_blocks.alias("rivals"))
    theirs = candidates.select(*(F.col(c).alias(c) for c in columns), all_blocks.alias("against"), block.alias("own"))

    def beaten_rows(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names = list(columns)
        return left.loc[_beaten(left[names].to_numpy(), right[names].to_numpy()), names]

    beaten = (mine.groupBy("block", "rivals").cogroup(theirs.groupBy("against", "own"))
              .applyInPandas(beaten_rows, values.schema))
    return whole.join(candidates.join(beaten, list(columns), "left_anti"), list(columns), "left_semi")
