"""Suggested repairs against comparing all pairs of names. Names are made up or damaged for the test."""

from __future__ import annotations

import random

import pytest

from tallgrass import queries
from tallgrass.plans import name_repairs


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def expected(orphans, creatures, most: int) -> list[tuple]:
    rows = []
    for name in set(orphans):
        near = {c: distance(name, c) for c in set(creatures) if c is not None and abs(len(c) - len(name)) <= most}
        least = min(near.values(), default=most + 1)
        ties = [c for c, d in near.items() if d == least] if least <= most else []
        rows += [(name, c, least, len(ties)) for c in ties] or [(name, None, None, 0)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_suggestions_equal_all_pairs(spark, most):
    rng = random.Random(most)
    creatures = ["".join(rng.choices("abé-", k=rng.randint(0, 7))) for _ in range(150)] + [None, "x" * 40]
    orphans = ["".join(rng.choices("abeé- ", k=rng.randint(0, 8))) for _ in range(60)] + ["x" * 39 + "🙂", ""]
    found = name_repairs.suggest_repairs(spark.createDataFrame([(n,) for n in orphans], "name string"),
                                         spark.createDataFrame([(n,) for n in creatures], "name string"), most)
    assert sorted(map(tuple, found.collect()), key=str) == expected(orphans, creatures, most)


def test_index_of_remainders_is_not_broadcast(spark, odd):
    plan = queries.suggest_orphan_repairs(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [rest" in plan and "HashJoin [rest" not in plan


def test_orphans_of_the_catalog(spark, odd):
    orphans = [r.name for r in queries.orphan_names(spark, odd).collect()]
    creatures = [r.name for r in queries.stg_types(spark, odd).selectExpr("creature_name AS name").distinct().collect()]
    assert sorted(map(tuple, queries.suggest_orphan_repairs(spark, odd).collect()), key=str) == expected(orphans, creatures, 2)
