"""Current fetches, validation and extraction on a small fetch log built here.

Every document below is made up for the test, including the deliberately broken
ones (truncated JSON, a missing key, a null height, a weight sent as text, a
move URL without its trailing slash).
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from tallgrass import schemas
from tallgrass.functions.columns import id_from_url, name_problems, table_name_from_path
from tallgrass.plans import crawl

T0 = datetime(2026, 12, 1)
API = "https://api.example.test/v2"


def _creature(i, name, types, stats, **over):
    doc = {"id": i, "name": name, "height": 7, "weight": 69, "species": {"name": name},
           "types": [{"slot": n + 1, "type": {"name": t}} for n, t in enumerate(types)],
           "stats": [{"base_stat": v, "stat": {"name": s}} for s, v in stats]}
    doc.update(over)
    return json.dumps(doc)


def _row(resource, kind, list_name, url, status, body, minutes, attempt=1):
    return (resource, kind, list_name, url, status, body, T0 + timedelta(minutes=minutes), attempt)


def _log():
    listing = lambda res, names: json.dumps({"count": len(names), "next": None, "previous": None, "results": [
        {"name": n, "url": f"{API}/{res}/{i + 1}/"} for i, n in enumerate(names)]})
    return [
        _row("creature", "listing", None, f"{API}/creature/?offset=0&limit=1000", 200,
             listing("creature", ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta"]), 0),
        # alpha: two types, two stats; a failed first attempt, then a retry that wins.
        _row("creature", "detail", "alpha", f"{API}/creature/1/", 503, "Service Unavailable", 1),
        _row("creature", "detail", "alpha", f"{API}/creature/1/", 200,
             _creature(1, "alpha", ["grass", "poison"], [("hp", 45), ("attack", 49)]), 2, 2),
        # beta: recorded twice (an exact copy), stored out of order.
        _row("creature", "detail", "beta", f"{API}/creature/2/", 200, _creature(2, "Beta ", ["fire"], [("hp", 78)]), 5),
        _row("creature", "detail", "beta", f"{API}/creature/2/", 200, _creature(2, "Beta ", ["fire"], [("hp", 78)]), 5),
        # gamma: no types and no stats.
        _row("creature", "detail", "gamma", f"{API}/creature/3/", 200, _creature(3, "gamma", [], []), 6),
        # delta: a 404, skipped silently.
        _row("creature", "detail", "delta", f"{API}/creature/4/", 404, "Not Found", 7),
        # eps: truncated JSON.
        _row("creature", "detail", "eps", f"{API}/creature/5/", 200, '{"id": 5, "name": "eps"', 8),
        # zeta: no id.  eta: null height.  theta: weight sent as text.
        _row("creature", "detail", "zeta", f"{API}/creature/6/", 200,
             json.dumps({"name": "zeta", "height": 1, "weight": 2, "types": [], "stats": []}), 9),
        _row("creature", "detail", "eta", f"{API}/creature/7/", 200, _creature(7, "eta", ["rock"], [], height=None), 10),
        _row("creature", "detail", "theta", f"{API}/creature/8/", 200, _creature(8, "theta", ["rock"], [], weight="69"), 11),
        # A later, better fetch of a URL stored before an older one.
        _row("generation", "detail", "gen-1", f"{API}/generation/1/?offset=0&limit=500", 200,
             json.dumps({"id": 1, "name": "internal", "species": [{"name": "alpha"}, {"name": "beta"}, {"name": "alpha"}]}), 30),
        _row("generation", "detail", "gen-1", f"{API}/generation/1/?offset=0&limit=500", 500, "Internal Server Error", 20),
        _row("generation", "detail", "gen-2", f"{API}/generation/2/?offset=0&limit=500", 200,
             json.dumps({"id": 2, "name": "internal", "species": []}), 31),
        _row("habitat", "detail", "internal", f"{API}/habitat/1/?offset=0&limit=500", 200,
             json.dumps({"id": 1, "name": "forest", "species": [{"name": "alpha"}]}), 40),
        _row("habitat", "detail", "internal", f"{API}/habitat/2/?offset=0&limit=500", 200,
             json.dumps({"id": 2, "name": "sea", "species": []}), 41),
        _row("move", "detail", "bump", f"{API}/move/10/?offset=0&limit=500", 200,
             json.dumps({"id": 10, "name": "bump", "accuracy": None, "learned_by": [{"name": "alpha"}, {"name": "beta"}]}), 50),
        _row("move", "detail", "bump", f"{API}/move/10/?offset=500&limit=500", 200,
             json.dumps({"id": 10, "name": "bump", "accuracy": None, "learned_by": [{"name": "gamma"}]}), 51),
        _row("move", "detail", "idle", f"{API}/move/11/", 200,
             json.dumps({"id": 11, "name": "idle", "accuracy": 50, "learned_by": []}), 52),
        _row("move", "detail", "nope", f"{API}/move/12", 200,
             json.dumps({"id": 12, "name": "nope", "accuracy": 90, "learned_by": [{"name": "alpha"}]}), 53),
        _row("move", "detail", "down", f"{API}/move/13/", 404, "Not Found", 54),
        _row("move", "detail", "float", f"{API}/move/14/", 200,
             json.dumps({"id": 14, "name": "float", "accuracy": 85.5, "learned_by": [{"name": "alpha"}]}), 55),
    ]


@pytest.fixture(scope="module")
def responses(spark):
    return spark.createDataFrame(_log(), schemas.API_RESPONSES)


@pytest.fixture(scope="module")
def checked(responses):
    return crawl.checked_details(crawl.current_fetches(responses))


def test_current_fetch_and_fetch_counts(responses):
    latest = {r.url: r for r in crawl.latest_fetch_per_url(responses).collect()}
    assert latest[f"{API}/creature/1/"].status == 200 and latest[f"{API}/creature/1/"].n_fetches == 2
    assert latest[f"{API}/creature/2/"].n_fetches == 1
    assert latest[f"{API}/generation/1/?offset=0&limit=500"].status == 200


def test_rejections(responses):
    got = {(r.url.rsplit("/v2/", 1)[1], r.reason) for r in
           crawl.validate_detail_documents(crawl.current_fetches(responses)).collect()}
    assert got == {("creature/5/", "json"), ("creature/6/", "key"), ("creature/7/", "key"),
                   ("creature/8/", "key"), ("move/12", "url"), ("move/13/", "status"), ("move/14/", "key")}


def test_extracted_rows(checked):
    def rows(name):
        return sorted(tuple(r) for r in crawl.extract(checked, name).collect())

    assert rows("creature_info") == [(1, "alpha", 7, 69, "grass"), (1, "alpha", 7, 69, "poison"),
                                     (2, "Beta ", 7, 69, "fire"), (3, "gamma", 7, 69, None)]
    assert rows("creature_base_stats") == [(1, "alpha", "attack", 49), (1, "alpha", "hp", 45),
                                           (2, "Beta ", "hp", 78)]
    assert rows("creature_generations") == sorted([("gen-1", "alpha"), ("gen-1", "beta"), ("gen-1", "alpha"),
                                                   ("gen-2", None)], key=str)
    assert rows("creature_habitats") == [("forest", "alpha")]
    assert rows("creature_moves") == [("alpha", 10, "bump", None), ("beta", 10, "bump", None),
                                      ("gamma", 10, "bump", None)]


def test_refetch_queue(responses):
    got = {(r.url.rsplit("/v2/", 1)[1], r.last_status, r.reason) for r in
           crawl.refetch_queue(crawl.current_fetches(responses)).collect()}
    assert got == {("creature/4/", 404, "status"), ("creature/5/", 200, "json"), ("creature/6/", 200, "key"),
                   ("creature/7/", 200, "key"), ("creature/8/", 200, "key")}


def test_column_functions(spark):
    df = spark.createDataFrame([
        ("https://x/move/12/", "data/creature_moves.snappy.parquet", " Beta"),
        ("https://x/move/12/?offset=500&limit=500", "lake/exports/data/creature_info.parquet", "éclair"),
        ("https://x/move/12?offset=0", "creature_habitats/", "plain"),
        ("https://x/move/12", "a/b/creature_base_stats", "Ünder "),
    ], "url string, path string, name string")
    got = df.select(id_from_url("url").alias("id"), table_name_from_path("path").alias("t"),
                    name_problems(df["name"]).alias("p")).collect()
    assert [tuple(r) for r in got] == [
        (12, "creature_moves", "space,case"), (12, "creature_info", "non_ascii"),
        (None, "creature_habitats", ""), (None, "creature_base_stats", "space,case,non_ascii")]


def test_empty_log_gives_empty_typed_datasets(spark):
    empty = spark.createDataFrame([], schemas.API_RESPONSES)
    checked = crawl.checked_details(crawl.current_fetches(empty))
    for name, schema in schemas.RAW_DATASETS.items():
        df = crawl.extract(checked, name)
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
        assert df.count() == 0
    assert crawl.validate_detail_documents(crawl.current_fetches(empty)).count() == 0
