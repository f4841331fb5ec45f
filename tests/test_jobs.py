"""Jobs that write: lake ingest, views, materialised tables, dashboard table, warehouse appends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallgrass import queries, schemas
from tallgrass.plans import ingest, questions, staging
from tallgrass.plans.load import load_lake_to_warehouse
from tallgrass.sources.tables import Warehouse, read_table
from tallgrass.sources.warehouse import SchemaMismatch, append_to_table, scratch_database
from tests.compare import assert_same


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ingest_report_matches_extractions(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    assert_same(queries.ingest_catalog_to_lake(spark, folder), folder, ingest.INGEST_REPORT_SQL)


def test_ingest_writes_the_extracted_rows_and_replaces_them(spark, sf001, scratch_dir):
    responses = read_table(spark, sf001, "api_responses")
    lake = f"{scratch_dir}/lake"
    first = {r.dataset: r.n_rows for r in ingest.ingest_catalog_to_lake(spark, responses, lake).collect()}
    # Storage order does not matter, and a second run replaces the first.
    second = {r.dataset: r.n_rows for r in
              ingest.ingest_catalog_to_lake(spark, responses.orderBy(F.rand(7)), lake).collect()}
    assert first == second
    moves = ingest.read_lake_dataset(spark, lake, "creature_moves")
    assert moves.schema == schemas.CREATURE_MOVES
    expected = queries.extract_moves(spark, sf001)
    assert moves.exceptAll(expected).count() == 0 and expected.exceptAll(moves).count() == 0


def test_ingest_fails_without_writing_when_a_listing_failed(spark, sf001, scratch_dir):
    responses = read_table(spark, sf001, "api_responses")
    # A made-up failed retry of a listing page, recorded after every other fetch.
    page = responses.where(F.col("kind") == "listing").limit(1)
    failed = page.select(*[F.lit(503).cast("int").alias("status") if c == "status" else
                           (F.col("fetched_at") + F.expr("INTERVAL 30 DAYS")).alias(c) if c == "fetched_at"
                           else F.col(c) for c in responses.columns])
    lake = f"{scratch_dir}/lake"
    with pytest.raises(ingest.IncompleteCrawl):
        ingest.ingest_catalog_to_lake(spark, responses.unionByName(failed), lake)
    import os
    assert not os.path.exists(lake)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_published_and_materialised_views(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    assert_same(queries.publish_staging_views(spark, folder), folder, staging.VIEW_ROW_COUNTS_SQL)
    assert_same(queries.materialize_staging_tables(spark, folder), folder, staging.STAGING_TABLE_ROW_COUNTS_SQL)


def test_views_reflect_later_appends_and_previews_are_prefixes(spark, sf001, scratch_dir):
    database = scratch_database(spark, scratch_dir)
    for t in schemas.WAREHOUSE_TABLES:
        read_table(spark, sf001, t).write.saveAsTable(f"{database}.{t}")
    staging.publish_views(spark, database)
    before = spark.table(f"{database}.stg_physical_stats").count()
    # A made-up creature appended after publishing shows up without republishing.
    extra = spark.createDataFrame(
        [(99999999, "zz-made-up", 1, 2, None)], "id bigint, name string, height bigint, weight bigint, types string"
    ).withColumn("loaded_at", F.current_timestamp())
    append_to_table(spark, extra, f"{database}.creature_info")
    assert spark.table(f"{database}.stg_physical_stats").count() == before + 1
    full = spark.table(f"{database}.stg_moves").collect()
    staging.publish_views(spark, database, limit=100, view_database=database)
    preview = spark.table(f"{database}.stg_moves").collect()
    assert preview == full[:100]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_dashboard_table_matches_questions(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    assert_same(queries.refresh_dashboard_answers(spark, folder), folder, questions.DASHBOARD_ANSWERS_SQL)


def test_append_rejects_other_columns_and_keeps_duplicates(spark, scratch_dir):
    database = scratch_database(spark, scratch_dir)
    table = f"{database}.creature_moves"
    rows = spark.createDataFrame([("a", 1, "m", 5.0), ("a", 1, "m", 5.0)], schemas.CREATURE_MOVES)
    append_to_table(spark, rows, table)
    append_to_table(spark, rows, table)
    assert spark.table(table).count() == 4
    wrong = rows.withColumn("move_accuracy", F.col("move_accuracy").cast("bigint"))
    with pytest.raises(SchemaMismatch):
        append_to_table(spark, wrong, table)
    assert spark.table(table).count() == 4


def test_load_run_appends_every_request_in_order(spark, sf001, scratch_dir):
    manifest = read_table(spark, sf001, "load_manifest")
    run = manifest.where(F.col("run_id") == 20260003)
    database = scratch_database(spark, scratch_dir)

    def dataset_for(path):
        name = path.rsplit("/", 1)[-1].split(".", 1)[0]
        return read_table(spark, sf001, name).drop("loaded_at")

    report = load_lake_to_warehouse(spark, run, database, dataset_for).collect()
    assert len(report) == run.count()
    # The run requested each dataset twice: both appends are kept, with their own load time.
    info = spark.table(f"{database}.creature_info")
    assert info.count() == 2 * read_table(spark, sf001, "creature_info").count()
    assert info.select("loaded_at").distinct().count() == 2
    # The load runs after its request.
    assert info.agg(F.min("loaded_at")).first()[0] > max(r.requested_at for r in report)


def test_warehouse_tables_from_a_database_match_a_folder(spark, sf001, scratch_dir):
    database = scratch_database(spark, scratch_dir)
    for t in schemas.WAREHOUSE_TABLES:
        read_table(spark, sf001, t).write.saveAsTable(f"{database}.{t}")
    a = questions.count_by_generation(spark, Warehouse.from_database(spark, database))
    b = queries.count_by_generation(spark, sf001)
    assert sorted(a.collect()) == sorted(b.collect())


def test_dashboard_refresh_replaces_the_table(spark, sf001, scratch_dir):
    from tallgrass.plans.refresh import refresh_dashboard_answers

    database = scratch_database(spark, scratch_dir)
    table = f"{database}.answers"
    wh = Warehouse.from_folder(spark, sf001)
    first = refresh_dashboard_answers(spark, wh, table, f"{scratch_dir}/versions").count()
    location_1 = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    second = refresh_dashboard_answers(spark, wh, table, f"{scratch_dir}/versions").count()
    location_2 = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    assert first == second == spark.table(table).count()
    assert location_1 != location_2


def test_bucketed_warehouse_views_need_no_shuffle(spark, sf01, scratch_dir):
    database = scratch_database(spark, scratch_dir)
    for t in schemas.WAREHOUSE_TABLES:
        append_to_table(spark, read_table(spark, sf01, t), f"{database}.{t}", buckets=8)
        # A second append keeps the bucketing.
        append_to_table(spark, read_table(spark, sf01, t).limit(50), f"{database}.{t}")
    bucketed = Warehouse.from_database(spark, database)
    plain = Warehouse(*(df.unionByName(df.limit(50)) for df in
                        (Warehouse.from_folder(spark, sf01).by_name().values())))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("stg_moves", "stg_generations", "stg_stats"):
            df = staging.view_rows(spark, bucketed, name)
            assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
            assert sorted(df.collect()) == sorted(staging.view_rows(spark, plain, name).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
