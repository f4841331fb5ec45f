"""Answers read from creature and move documents, and creatures unbeaten in all stats."""

from __future__ import annotations

import random

import pytest

from tallgrass import queries
from tallgrass.operators.skyline import unbeaten
from tallgrass.plans import analytics, creature_documents
from tests.compare import assert_same

CASES = [
    (queries.creature_origins, creature_documents.CREATURE_ORIGINS_SQL),
    (queries.form_differences, creature_documents.FORM_DIFFERENCES_SQL),
    (queries.move_strength_by_type, creature_documents.MOVE_STRENGTH_BY_TYPE_SQL),
    (queries.undominated_creatures, analytics.UNDOMINATED_CREATURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, folder_name, query, sql):
    folder = f"{data_dir}/{folder_name}"
    assert assert_same(query(spark, folder), folder, sql) > 0


@pytest.mark.parametrize("block_points", [5, 2048])
def test_unbeaten_points_match_all_pairs(spark, monkeypatch, block_points):
    monkeypatch.setattr("tallgrass.operators.skyline.BLOCK_POINTS", block_points)
    rng = random.Random(7)
    # Points near a plane of equal sums: many are unbeaten; some repeat, some lack a value.
    points = [(a, b, 40 - a - b - rng.randint(0, 1)) for a, b in ((rng.randint(0, 12), rng.randint(0, 12)) for _ in range(150))]
    rows = list(enumerate(points + points[:10])) + [(900, (99, None, 99))]
    df = spark.createDataFrame([(i, *p) for i, p in rows], "id int, a int, b int, c int").repartition(4)
    want = {i for i, p in rows if None not in p
            and not any(q != p and all(x >= y for x, y in zip(q, p)) for q in points)}
    assert {r.id for r in unbeaten(df, ("a", "b", "c")).collect()} == want
    assert unbeaten(df.where("id < 0"), ("a", "b", "c")).collect() == []
