"""Exact top-k Jaccard neighbours against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from tallgrass import queries
from tallgrass.plans import analytics
from tests.compare import assert_same


def _brute_force(sets: dict[str, set[int]], k: int) -> set[tuple]:
    out = set()
    for a, sa in sets.items():
        scored = []
        for b, sb in sets.items():
            if a == b:
                continue
            i = len(sa & sb)
            if i:
                scored.append((-(i / len(sa | sb)), b))
        for rank, (neg, b) in enumerate(sorted(scored)[:k], start=1):
            out.add((a, rank, b, round(-neg, 9)))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_move_neighbors_match_all_pairs_reference(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    assert_same(queries.move_jaccard_neighbors(spark, folder), folder, analytics.MOVE_SET_NEIGHBORS_SQL)
