"""Deterministic k-means (Lloyd's algorithm) over DataFrame rows.

The points stay distributed; only the k centres live on the driver. Each round
is one pass over the cached points with ``mapInPandas``: every partition
assigns its points to the nearest centre (ties go to the lowest cluster index)
under the round's centres and under the previous round's, and emits a single
row with per-cluster sizes, coordinate sums and the number of assignments that
changed. The driver adds up one small row per partition and moves each centre
to its points' mean; a cluster left without points keeps its centre. The loop
stops when no assignment changes or after ``max_rounds`` rounds.

The centres change every round. Written as SQL expressions they would be
literals compiled into new generated code each round; as arguments of a
vectorised numpy function they cost nothing to change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tallgrass.session import checkpoint_root


def _assign(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each row (first index on ties) and the squared distances."""
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d


def _pack(id_col: str, features: list[str]):
    """Each Arrow batch of points as one row of arrays, so rounds move few, wide rows."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"ids": [pdf[id_col].to_numpy(dtype=np.int64)],
                                    **{f: [pdf[f].to_numpy(dtype=float)] for f in features}})

    return pack


def _points(pdf_row, features: list[str]) -> np.ndarray:
    return np.column_stack([np.asarray(pdf_row[f], dtype=float) for f in features])


def _round_summaries(features: list[str], used: np.ndarray, before: np.ndarray | None):
    k, dim = used.shape

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = np.zeros(k, dtype=np.int64)
        sums = np.zeros((k, dim))
        changed = 0
        for pdf in batches:
            for _, row in pdf.iterrows():
                x = _points(row, features)
                labels, _ = _assign(x, used)
                sizes += np.bincount(labels, minlength=k)
                np.add.at(sums, labels, x)
                if before is None:
                    changed += len(x)
                else:
                    changed += int((labels != _assign(x, before)[0]).sum())
        # One row per partition, whatever the number of points.
        yield pd.DataFrame({"sizes": [sizes.tolist()], "sums": [sums.ravel().tolist()],
                            "changed": [changed]})

    return summarise


def _label(id_col: str, features: list[str], used: np.ndarray, moved: np.ndarray):
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _, row in pdf.iterrows():
                x = _points(row, features)
                labels, _ = _assign(x, used)
                dist = np.sqrt(((x - moved[labels]) ** 2).sum(axis=1))
                yield pd.DataFrame({id_col: np.asarray(row["ids"], dtype=np.int64),
                                    "cluster": labels.astype(np.int32), "distance": dist})

    return label


def kmeans(points: DataFrame, id_col: str, features: list[str], initial: list[list[float]],
           max_rounds: int = 100) -> tuple[DataFrame, list[list[float]], int]:
    """Cluster ``points`` starting from the ``initial`` centres.

    Returns (rows of id, cluster and distance to the final centre, the final
    centres, rounds run). The points' Arrow batches are packed into one row of
    arrays each and checkpointed to the shared checkpoint folder (a lineage-free
    reread that survives executor loss) and cached, so a round moves a few wide
    rows into Python instead of every point.
    """
    checkpoint_root(points.sparkSession)
    data = points.select(id_col, *features)
    packed_schema = "ids array<bigint>, " + ", ".join(f"{f} array<double>" for f in features)
    packed = data.mapInPandas(_pack(id_col, features), packed_schema).checkpoint(eager=True).cache()
    used = np.asarray(initial, dtype=float)
    k, dim = used.shape
    before: np.ndarray | None = None
    moved = used
    rounds = 0
    summary_schema = "sizes array<bigint>, sums array<double>, changed bigint"
    while rounds < max_rounds:
        rounds += 1
        # One row per partition: the driver receives as many rows as there are partitions.
        parts = packed.mapInPandas(_round_summaries(features, used, before), summary_schema).collect()
        sizes = np.sum([np.asarray(p["sizes"], dtype=np.int64) for p in parts], axis=0)
        sums = np.sum([np.asarray(p["sums"], dtype=float).reshape(k, dim) for p in parts], axis=0)
        changed = sum(p["changed"] for p in parts)
        moved = used.copy()
        filled = sizes > 0
        moved[filled] = sums[filled] / sizes[filled, None]
        if before is not None and changed == 0:
            break
        if rounds < max_rounds:
            before, used = used, moved
    schema = f"{id_col} bigint, cluster int, distance double"
    result = packed.mapInPandas(_label(id_col, features, used, moved), schema)
    return result, moved.tolist(), rounds
