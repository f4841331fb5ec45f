"""Frequent move sets against counting every set, and creatures per span of loads against exact counts."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallgrass import queries
from tallgrass.plans import load_sketches, move_sets
from tallgrass.sources.tables import Warehouse
from tallgrass.sources.warehouse import NAME_COLUMNS


def expected_sets(rows, min_percent: float) -> dict[tuple, tuple]:
    learners = {}
    for name, move in rows:
        learners.setdefault(name, set()).add(move)
    n, found = len(learners), {}
    who = {move: {name for name, own in learners.items() if move in own} for move in {m for own in learners.values() for m in own}}
    level = {(move,): names for move, names in who.items() if 100 * len(names) >= min_percent * n}
    singles = sorted(level)
    while level:
        level = {(*moves, last): names & who[last] for moves, names in level.items() for (last,) in singles
                 if last > moves[-1] and 100 * len(names & who[last]) >= min_percent * n}
        for moves, names in level.items():
            chance = 1.0
            for move in moves:
                chance *= len(who[move]) / n
            found[moves] = len(names), len(names) / n / chance
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sets_equal_brute_force(spark, data_dir, folder):
    moves = Warehouse.from_folder(spark, f"{data_dir}/{folder}").moves
    expected = expected_sets([tuple(r) for r in moves.select("learned_by", "move_id").distinct().collect()], 2)
    found = {tuple(r.move_ids): (r.n_learners, r.lift) for r in queries.moves_learned_together(spark, f"{data_dir}/{folder}").collect()}
    assert found.keys() == expected.keys() and len(found) > 10
    assert all(found[s][0] == expected[s][0] and found[s][1] == pytest.approx(expected[s][1]) for s in found)


def test_bound_is_exact_and_no_moves_give_no_sets(spark):
    rows = [(f"c{i}", move) for i in range(100) for move in (1, 2, 3) if move == 1 or i < 4 + move]
    moves = spark.createDataFrame(rows, "learned_by string, move_id long")
    for percent in (6, 7, 7.5):
        found = {tuple(r.move_ids) for r in move_sets.moves_learned_together(moves, percent).collect()}
        assert found == expected_sets(rows, percent).keys()
    assert move_sets.moves_learned_together(moves.limit(0)).count() == 0


def test_spans_are_answered_from_stored_sketches(spark, sf01, scratch_dir):
    wh = Warehouse.from_folder(spark, sf01)
    tables = wh.by_name()
    last = {name: t.agg(F.max("loaded_at")).first()[0] for name, t in tables.items()}
    load_sketches.sketch_loads(spark, Warehouse(*(t.where(F.col("loaded_at") < last[name]) for name, t in tables.items())), scratch_dir)
    before = load_sketches.stored_sketches(spark, scratch_dir)
    load_sketches.sketch_loads(spark, wh, scratch_dir)
    after = load_sketches.stored_sketches(spark, scratch_dir)
    assert before.exceptAll(after).isEmpty() and after.count() == before.count() + 5
    found = load_sketches.creatures_per_load_span(after).collect()
    names = {t: {} for t in tables}
    for t, table in tables.items():
        for r in table.groupBy("loaded_at").agg(F.collect_set(NAME_COLUMNS[t]).alias("names")).collect():
            names[t][r.loaded_at] = set(r.names)
    assert len(found) == sum(len(list(combinations(loads, 2))) + len(loads) for loads in names.values())
    for r in found:
        exact = len(set().union(*(own for at, own in names[r.table_name].items() if r.first_loaded_at <= at <= r.last_loaded_at)))
        assert abs(r.n_creatures_est - exact) <= 0.05 * exact
