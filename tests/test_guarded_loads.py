"""Replacing and guarding loads, and the history that holds each fact once per run of loads."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallgrass import queries, schemas
from tallgrass.plans import guarded_loads, load_history
from tallgrass.plans.ingest import stamp_load
from tallgrass.sources.tables import Warehouse, read_table
from tallgrass.sources.warehouse import scratch_database
from tests.compare import assert_same

EXTRACTED = {"creature_info": queries.extract_entities, "creature_generations": queries.extract_generations,
             "creature_moves": queries.extract_moves, "creature_habitats": queries.extract_habitats,
             "creature_base_stats": queries.extract_base_stats}


@pytest.fixture()
def database(spark, sf001, scratch_dir) -> str:
    name = scratch_database(spark, scratch_dir)
    for table in schemas.WAREHOUSE_TABLES:
        read_table(spark, sf001, table).write.saveAsTable(f"{name}.{table}")
    return name


def same(left, right) -> bool:
    return left.exceptAll(right.select(*left.columns)).isEmpty() and right.select(*left.columns).exceptAll(left).isEmpty()


def test_a_stopped_replacement_is_completed_by_a_rerun(spark, sf001, database, scratch_dir, monkeypatch):
    """The crawl has no habitats, so a second look for the latest load would find an earlier one there."""
    responses = read_table(spark, sf001, "api_responses").where("resource <> 'habitat'")
    publish, done = guarded_loads.publish_version, []

    def stopping(spark, df, table, root):
        if len(done) == 4:
            raise RuntimeError("stopped (made up for the test)")
        done.append(publish(spark, df, table, root))

    monkeypatch.setattr(guarded_loads, "publish_version", stopping)
    with pytest.raises(RuntimeError):
        guarded_loads.replace_latest_load(spark, responses, database, f"{scratch_dir}/run")
    monkeypatch.setattr(guarded_loads, "publish_version", publish)
    for _ in range(2):
        report = {r.table_name: r for r in guarded_loads.replace_latest_load(spark, responses, database, f"{scratch_dir}/run").collect()}
        for table in schemas.WAREHOUSE_TABLES:
            before, after = read_table(spark, sf001, table), spark.table(f"{database}.{table}")
            latest = before.agg(F.max("loaded_at")).first()[0]
            added = before.limit(0) if table == "creature_habitats" else stamp_load(EXTRACTED[table](spark, sf001), latest)
            assert same(after, before.where(F.col("loaded_at") < latest).unionByName(added))
            assert report[table].n_rows == after.count() and report[table].loaded_at == latest


def test_an_incomplete_crawl_is_not_appended(spark, sf001, database, scratch_dir):
    responses, run_time = read_table(spark, sf001, "api_responses"), datetime(2027, 1, 5)
    some = responses.where("resource <> 'move' OR kind = 'listing' OR pmod(hash(url), 4) > 0")
    for crawl, appended in ((some, False), (responses, True), (responses, True)):
        report = guarded_loads.append_load_if_complete(spark, crawl, database, f"{scratch_dir}/lake", run_time, max_lost_percent=10)
        assert {r.appended for r in report.collect()} == {appended}
        for table in schemas.WAREHOUSE_TABLES:
            new = EXTRACTED[table](spark, sf001).count() if appended else 0
            assert spark.table(f"{database}.{table}").count() == read_table(spark, sf001, table).count() + new


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_history_report_matches_its_reference(spark, data_dir, folder_name):
    assert_same(queries.store_load_history(spark, f"{data_dir}/{folder_name}"), f"{data_dir}/{folder_name}", load_history.LOAD_HISTORY_SQL)


def test_every_load_is_restored_and_a_further_one_extends_the_history(spark, odd):
    for table in (Warehouse.from_folder(spark, odd).info, spark.createDataFrame(
            [("a", None, 1), ("a", None, 1), ("b", 1.5, 1), ("b", 1.5, 3), ("a", None, 2), ("c", None, 2), ("c", None, 3), ("a", None, 4)],
            "name string, accuracy double, day int").select("name", "accuracy", F.timestamp_seconds(F.col("day") * 86400).alias("loaded_at"))):
        times = [r[0] for r in table.select("loaded_at").distinct().orderBy("loaded_at").collect()]
        history = load_history.history_of(table).cache()
        for at in times:
            assert same(load_history.facts_at(history, at), table.where(F.col("loaded_at") == at).drop("loaded_at").distinct())
        before = load_history.history_of(table.where(F.col("loaded_at") < times[-1]))
        last = table.where(F.col("loaded_at") == times[-1]).drop("loaded_at")
        assert same(load_history.with_load(before, last, times[-1]), history)


def test_a_history_of_many_loads_with_gaps(spark):
    """Fact 0 is in all 130 loads, fact 1 in every other one, fact 2 in loads 60 to 69 and in the last."""
    table = spark.sql("""
        SELECT fact, timestamp'2024-01-01' + make_dt_interval(nth) AS loaded_at
        FROM (SELECT explode(sequence(0, 129)) AS nth) CROSS JOIN (SELECT explode(array(0, 1, 2, 2)) AS fact)
        WHERE fact = 0 OR fact = 1 AND nth % 2 = 1 OR fact = 2 AND (nth BETWEEN 60 AND 69 OR nth = 129)""")
    day = "datediff({}, date'2024-01-01')"
    got = load_history.history_of(table).selectExpr("fact", day.format("valid_from"), day.format("valid_to")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(0, 0, None), *((1, n, n + 1 if n < 129 else None) for n in range(1, 130, 2)), (2, 60, 70), (2, 129, None)], key=str)


def test_rows_are_not_sorted_or_grouped_before_they_are_shuffled(spark):
    """Tasks seldom hold two loads of a fact, so grouping there would only fill memory and spill."""
    table = spark.sql("SELECT id, timestamp'2024-01-01' AS loaded_at FROM range(3)")
    plan = load_history.history_of(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
