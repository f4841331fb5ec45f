"""End to end on a tiny hand-made catalog: crawl log, ingest, load, views and answers.

Every document is made up for the test: four creatures (one a form whose name
differs from its species, one with no types or stats), a failed fetch, three
generations (one empty) and a failed one, three habitats (one empty) and a
failed one, and four moves (one without accuracy, one without learners).
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallgrass import schemas
from tallgrass.plans import ingest, questions, staging
from tallgrass.sources.tables import Warehouse

T0 = datetime(2026, 12, 1)


def _creature(i, name, h, w, types, stats):
    return json.dumps({"id": i, "name": name, "height": h, "weight": w,
                       "types": [{"slot": n + 1, "type": {"name": t}} for n, t in enumerate(types)],
                       "stats": [{"base_stat": v, "stat": {"name": s}} for s, v in stats]})


def _log():
    rows = []

    def add(resource, kind, list_name, url, status, body):
        rows.append((resource, kind, list_name, url, status, body, T0 + timedelta(minutes=len(rows)), 1))

    listing = lambda res, items: json.dumps({"count": len(items), "next": None, "previous": None,
                                             "results": [{"name": n, "url": u} for n, u in items]})
    add("creature", "listing", None, "mem://creature/?offset=0", 200, listing("creature", [
        ("alpha", "mem://creature/1/"), ("beta", "mem://creature/2/"), ("gamma-form", "mem://creature/3/"),
        ("delta", "mem://creature/4/"), ("epsilon", "mem://creature/5/")]))
    add("creature", "detail", "alpha", "mem://creature/1/", 200,
        _creature(1, "alpha", 7, 69, ["grass", "poison"], [("hp", 45), ("attack", 49)]))
    add("creature", "detail", "beta", "mem://creature/2/", 200, _creature(2, "beta", 20, 900, ["fire"], [("hp", 78)]))
    add("creature", "detail", "gamma-form", "mem://creature/3/", 200,
        _creature(3, "gamma-form", 20, 600, ["grass"], [("hp", 50)]))
    add("creature", "detail", "delta", "mem://creature/4/", 200, _creature(4, "delta", 3, 40, [], []))
    add("creature", "detail", "epsilon", "mem://creature/5/", 404, "Not Found")
    species = lambda names: json.dumps({"id": 1, "name": "unused", "species": [{"name": n} for n in names]})
    add("generation", "listing", None, "mem://generation/?offset=0", 200, listing("generation", [
        ("gen-1", "mem://generation/1/"), ("gen-2", "mem://generation/2/"), ("gen-3", "mem://generation/3/"),
        ("gen-4", "mem://generation/4/")]))
    add("generation", "detail", "gen-1", "mem://generation/1/", 200, species(["alpha", "beta"]))
    add("generation", "detail", "gen-2", "mem://generation/2/", 200, species(["gamma", "delta", "epsilon"]))
    add("generation", "detail", "gen-3", "mem://generation/3/", 200, species([]))
    add("generation", "detail", "gen-4", "mem://generation/4/", 500, "Internal Server Error")
    habitat = lambda name, names: json.dumps({"id": 1, "name": name, "species": [{"name": n} for n in names]})
    add("habitat", "listing", None, "mem://habitat/?offset=0", 200, listing("habitat", [
        ("unused", f"mem://habitat/{i}/") for i in range(1, 5)]))
    add("habitat", "detail", "unused", "mem://habitat/1/", 200, habitat("forest", ["alpha", "gamma"]))
    add("habitat", "detail", "unused", "mem://habitat/2/", 200, habitat("cave", ["beta"]))
    add("habitat", "detail", "unused", "mem://habitat/3/", 200, habitat("sea", []))
    add("habitat", "detail", "unused", "mem://habitat/4/", 404, "Not Found")
    move = lambda name, acc, names: json.dumps({"id": 0, "name": name, "accuracy": acc,
                                                "learned_by": [{"name": n} for n in names]})
    add("move", "listing", None, "mem://move/?offset=0", 200, listing("move", [
        (n, f"mem://move/{i}/") for n, i in (("bump", 10), ("stare", 11), ("spark", 12), ("idle", 13))]))
    add("move", "detail", "bump", "mem://move/10/", 200, move("bump", 100, ["alpha", "beta", "epsilon"]))
    add("move", "detail", "stare", "mem://move/11/", 200, move("stare", None, ["alpha", "delta"]))
    add("move", "detail", "spark", "mem://move/12/", 200, move("spark", 85, ["beta"]))
    add("move", "detail", "idle", "mem://move/13/", 200, move("idle", 50, []))
    return rows


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    lake = str(tmp_path_factory.mktemp("golden") / "lake")
    responses = spark.createDataFrame(_log(), schemas.API_RESPONSES)
    report = {r.dataset: r.n_rows for r in ingest.ingest_catalog_to_lake(spark, responses, lake).collect()}
    assert report == {"quarantine": 0, "creature_info": 5, "creature_generations": 6, "creature_moves": 6,
                      "creature_habitats": 3, "creature_base_stats": 4}
    loaded = [ingest.stamp_load(ingest.read_lake_dataset(spark, lake, t), T0) for t in schemas.WAREHOUSE_TABLES]
    return Warehouse(*loaded)


def test_raw_datasets(warehouse):
    assert _set(warehouse.info.drop("loaded_at")) == sorted([
        (1, "alpha", 7, 69, "grass"), (1, "alpha", 7, 69, "poison"), (2, "beta", 20, 900, "fire"),
        (3, "gamma-form", 20, 600, "grass"), (4, "delta", 3, 40, None)], key=str)
    assert _set(warehouse.generations.drop("loaded_at")) == sorted([
        ("gen-1", "alpha"), ("gen-1", "beta"), ("gen-2", "gamma"), ("gen-2", "delta"), ("gen-2", "epsilon"),
        ("gen-3", None)], key=str)
    assert _set(warehouse.moves.drop("loaded_at")) == sorted([
        ("alpha", 10, "bump", 100.0), ("beta", 10, "bump", 100.0), ("epsilon", 10, "bump", 100.0),
        ("alpha", 11, "stare", None), ("delta", 11, "stare", None), ("beta", 12, "spark", 85.0)], key=str)
    assert _set(warehouse.habitats.drop("loaded_at")) == sorted([
        ("forest", "alpha"), ("forest", "gamma"), ("cave", "beta")], key=str)
    assert _set(warehouse.base_stats.drop("loaded_at")) == sorted([
        (1, "alpha", "hp", 45), (1, "alpha", "attack", 49), (2, "beta", "hp", 78), (3, "gamma-form", "hp", 50)],
        key=str)


EXPECTED_VIEWS = {
    "stg_generations": [(1, "gen-1", "alpha"), (2, "gen-1", "beta"), (4, "gen-2", "delta")],
    "stg_habitats": [(1, "forest", "alpha"), (2, "cave", "beta")],
    "stg_moves": [(1, "alpha", "bump", 100.0), (2, "beta", "spark", 85.0), (2, "beta", "bump", 100.0)],
    "stg_physical_stats": [(1, "alpha", 7, 69), (2, "beta", 20, 900), (3, "gamma-form", 20, 600),
                           (4, "delta", 3, 40)],
    "stg_stats": [(1, "alpha", "attack", 49), (1, "alpha", "hp", 45), (2, "beta", "hp", 78),
                  (3, "gamma-form", "hp", 50)],
    "stg_types": [(1, "alpha", "grass"), (1, "alpha", "poison"), (2, "beta", "fire"), (3, "gamma-form", "grass"),
                  (4, "delta", None)],
}

EXPECTED_ANSWERS = {
    "count_by_generation": [("gen-1", 2), ("gen-2", 1)],
    "count_by_habitat": [("forest", 1), ("cave", 1)],
    "type_distribution": [("grass", 2), ("poison", 1), ("fire", 1), (None, 1)],
    "moves_per_entity": [(1, "alpha", 1), (2, "beta", 2)],
    "tallest": [(2, "beta", 20), (3, "gamma-form", 20)],
    "heaviest": [(2, "beta", 900)],
}


@pytest.mark.parametrize("loads", [1, 2])
def test_views_and_answers_in_order_and_across_repeated_loads(spark, warehouse, loads):
    wh = warehouse
    if loads == 2:
        wh = Warehouse(*(df.unionByName(df.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY")))
                         for df in warehouse.by_name().values()))
        assert wh.moves.count() == 2 * warehouse.moves.count()
    for name, rows in EXPECTED_VIEWS.items():
        # The view's own order (nulls first) is part of the answer here.
        df = staging.staging_view(spark, wh, name)
        positions = [df.columns.index(c) for c in staging.VIEWS[name].order]
        want = sorted(rows, key=lambda r: tuple((r[i] is not None, r[i]) for i in positions))
        assert [tuple(r) for r in df.collect()] == want
    for name, rows in EXPECTED_ANSWERS.items():
        assert _set(getattr(questions, name)(spark, wh)) == sorted(rows, key=str)
