"""Replacing, rerunning and validating: what readers see after empty, unfinished and repeated writes."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallgrass import schemas
from tallgrass.plans import crawl, ingest, quality
from tallgrass.plans.fetch import LinkLoop, crawl_catalog
from tallgrass.plans.refresh import refresh_catalog
from tallgrass.sources import lake
from tallgrass.sources.rest import fetcher
from tallgrass.sources.tables import Warehouse, read_table
from tallgrass.sources.warehouse import append_to_table, scratch_database


def test_readers_take_the_newest_finished_version(spark, scratch_dir):
    path = f"{scratch_dir}/numbers"
    lake.write_version(spark.range(3), path)
    lake.write_version(spark.range(0), path)
    assert lake.read_dataset(spark, path).count() == 0
    # A made-up run that stopped part-way: files, but no mark that all are there.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version=v9")
    assert lake.read_dataset(spark, path).count() == 0
    with pytest.raises(FileNotFoundError):
        lake.read_dataset(spark, f"{scratch_dir}/none")


def test_datasets_of_one_ingest_switch_together(spark, sf001, scratch_dir):
    ingest.ingest_catalog_to_lake(spark, read_table(spark, sf001, "api_responses"), scratch_dir)
    before = ingest.read_lake_dataset(spark, scratch_dir, "creature_moves").count()
    # A later run that wrote one dataset and stopped is not read.
    lake.write_version(spark.createDataFrame([], schemas.CREATURE_MOVES), f"{scratch_dir}/creature_moves")
    assert ingest.read_lake_dataset(spark, scratch_dir, "creature_moves").count() == before > 0


def test_a_rerun_completes_a_load_that_stopped_part_way(spark, sf001, scratch_dir):
    responses, run_time = read_table(spark, sf001, "api_responses"), datetime(2026, 12, 5)
    database = scratch_database(spark, scratch_dir)
    ingest.ingest_catalog_to_lake(spark, responses, f"{scratch_dir}/lake")
    rows = {t: ingest.stamp_load(ingest.read_lake_dataset(spark, f"{scratch_dir}/lake", t), run_time) for t in schemas.RAW_DATASETS}
    append_to_table(spark, rows["creature_info"], f"{database}.creature_info")
    append_to_table(spark, rows["creature_moves"].limit(1), f"{database}.creature_moves")
    for _ in range(2):
        refresh_catalog(spark, responses, database, f"{scratch_dir}/lake", run_time, f"{scratch_dir}/answers")
        for table, expected in rows.items():
            stored = spark.table(f"{database}.{table}")
            assert stored.count() == expected.count() and stored.exceptAll(expected).isEmpty()


@pytest.mark.parametrize("repeated_keys", ["true", "false"])
def test_only_one_whole_json_value_is_a_document(spark, repeated_keys):
    """Whatever the session allows inside a VARIANT (false is Spark's own default)."""
    spark = spark.newSession()
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", repeated_keys)
    good = json.dumps({"name": "cave", "species": [{"name": "mole"}]})
    bodies = {  # made-up damaged bodies
        "h/1/": good, "h/2/": good + " trailing", "h/3/": good + good, "h/4/": f"{good},{good}", "h/5/": good[:-1],
        "h/6/": good[:-1] + ', "id": 1, "id": 2}', "h/7/": f"  {good}\n", "h/8/": "[1]",
        "h/9/": good + ',"end of body"', "h/10/": good + ',{"body_hash":1}] x', "h/11/": "null", "h/12/": good.replace('"', "'")}
    at = datetime(2026, 12, 1)
    rows = [("habitat", "detail", "x", url, 200, body, at, 1) for url, body in bodies.items()]
    rows.append(("move", "detail", "x", "no-slash", 200, json.dumps({"name": "m", "accuracy": None, "learned_by": []}), at, 1))
    log = spark.createDataFrame(rows, "resource string, kind string, list_name string, url string, status int, body string, "
                                      "fetched_at timestamp, attempt int")
    found = {r.url: r.reason for r in crawl.validate_detail_documents(crawl.current_fetches(log)).collect()}
    assert found == {**dict.fromkeys([f"h/{i}/" for i in (2, 3, 4, 5, 8, 9, 10, 11, 12)], "json"), "no-slash": "url"}


def test_next_links_are_followed_to_the_end_and_loops_raise(spark, scratch_dir):
    def transport(url, timeout=None):
        page = int(url.rsplit("/", 1)[-1])
        following = {4: None, 14: "mem://list/12"}.get(page, f"mem://list/{page + 1}")
        return 200, json.dumps({"next": following, "results": []})

    fetch = fetcher(transport, concurrency=1, sleep=lambda s: None)
    assert crawl_catalog(spark, [("habitat", "mem://list/0")], fetch, scratch_dir).count() == 5
    with pytest.raises(LinkLoop):
        crawl_catalog(spark, [("habitat", "mem://list/10")], fetch, scratch_dir)


def test_view_tests_and_freshness_report_faults(spark, sf001):
    wh = Warehouse.from_folder(spark, sf001)
    nameless = wh.by_name()["creature_info"].limit(1).withColumn("types", F.lit(None).cast("string")).withColumn("id", F.lit(None).cast("long"))
    broken = Warehouse(**{**wh.__dict__, next(k for k, v in wh.__dict__.items() if v is wh.by_name()["creature_info"]):
                          wh.by_name()["creature_info"].unionByName(nameless)})
    failed = quality.staging_view_tests(spark, broken).where("not passed and test = 'not_null'").collect()
    assert failed and all(r.failures > 0 for r in failed)
    last = wh.by_name()["creature_info"].agg(F.max("loaded_at")).first()[0]
    for hours, stale in ((5, False), (7, True)):
        report = {r.table_name: r for r in quality.source_freshness(wh, last + timedelta(hours=hours)).collect()}
        assert report["creature_info"].stale is stale and report["creature_info"].age_hours == hours
