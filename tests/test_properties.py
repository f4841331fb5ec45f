"""Properties: repeated loads change no view or answer; tie operators equal brute force."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallgrass.operators.ranking import rows_at_group_max, top_k_with_ties
from tallgrass.plans import questions, staging
from tallgrass.sources.tables import Warehouse


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_loading_twice_changes_no_view_or_answer(spark, sf001):
    once = Warehouse.from_folder(spark, sf001)
    twice = Warehouse(*(df.unionByName(df.orderBy(F.rand(3))).repartition(5) for df in
                        (once.info, once.generations, once.moves, once.habitats, once.base_stats)))
    assert twice.moves.count() == 2 * once.moves.count()
    for name in staging.VIEWS:
        assert _rows(staging.view_rows(spark, twice, name)) == _rows(staging.view_rows(spark, once, name))
    assert _rows(questions.dashboard_answers(spark, twice)) == _rows(questions.dashboard_answers(spark, once))


values = st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=0, max_size=40)


@settings(max_examples=15, deadline=None)
@given(values, st.integers(1, 6))
def test_top_k_with_ties_equals_brute_force(spark, vals, k):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    got = {(r.id, r.v, r.rank) for r in top_k_with_ties(df, "v", k).collect()}
    present = [v for v in vals if v is not None]
    want = set()
    for i, v in enumerate(vals):
        if v is None:
            continue
        rank = 1 + sum(1 for w in present if w > v)
        if rank <= k:
            want.add((i, v, rank))
    assert got == want


def test_group_max_keeps_every_tie(spark):
    rng = random.Random(9)
    # Made-up rows: one hot group holding most rows, ties at the maximum, and nulls.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 4)}", i, rng.choice([1, 2, 3, 3, None]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "g string, id int, h int")
    got = {(r.g, r.id) for r in rows_at_group_max(df, ["g"], "h").collect()}
    best = {}
    for g, _, h in rows:
        if h is not None:
            best[g] = max(best.get(g, h), h)
    assert got == {(g, i) for g, i, h in rows if h is not None and h == best.get(g)}
