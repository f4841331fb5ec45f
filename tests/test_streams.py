"""Streams: the final results equal the batch answers, across batches and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallgrass import queries
from tallgrass.plans import current as cur
from tallgrass.plans import ingest
from tallgrass.sources.tables import read_table
from tallgrass.streaming import batch_log, current_state, fetch_monitor, incremental_ingest
from tests.compare import assert_same


def _split(spark, folder, table, target, parts, seed=11):
    """Write ``table`` as ``parts`` files in random row order, oldest rows not first."""
    df = read_table(spark, folder, table).withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(target)


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stream_results_equal_batch(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    assert_same(queries.stream_upsert_current_entities(spark, folder), folder, cur.CURRENT_ENTITIES_SQL)
    assert_same(queries.stream_fetch_status_by_hour(spark, folder), folder,
                fetch_monitor.HOURLY_FETCH_COUNTS_SQL)
    assert_same(queries.resume_ingest_after_stop(spark, folder), folder, ingest.INGEST_REPORT_SQL)


def test_current_entities_over_many_batches_and_a_restart(spark, sf01, scratch_dir):
    source = f"{scratch_dir}/source"
    _split(spark, sf01, "creature_info", source, parts=4)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    stream = spark.readStream.schema(read_table(spark, sf01, "creature_info").schema) \
        .option("maxFilesPerTrigger", 1).parquet(source)
    _drain(current_state.run_current_entities(spark, stream, out, ck))
    # More rows arrive (a repeat of the whole table) and the job restarts from its checkpoint.
    _split(spark, sf01, "creature_info", source, parts=2, seed=5)
    stream = spark.readStream.schema(read_table(spark, sf01, "creature_info").schema) \
        .option("maxFilesPerTrigger", 1).parquet(source)
    _drain(current_state.run_current_entities(spark, stream, out, ck))
    got = current_state.read_current_entities(spark, out)
    want = cur.upsert_current_entities(read_table(spark, sf01, "creature_info"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_batch_of_the_log_is_not_gathered_in_one_task(spark, scratch_dir):
    for rows in (3, 2):  # the second attempt replaces the first
        batch_log.write_batch(spark.range(rows), scratch_dir, 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the log was large
    try:
        log = batch_log.read_log(spark, scratch_dir, "id bigint")
        assert "SortMergeJoin" not in log._jdf.queryExecution().executedPlan().toString()
        assert sorted(row.id for row in log.collect()) == [0, 1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_incremental_ingest_resumes_after_a_failed_write(spark, sf01, scratch_dir):
    source = f"{scratch_dir}/source"
    _split(spark, sf01, "api_responses", source, parts=4)
    schema = read_table(spark, sf01, "api_responses").schema
    work, ck = f"{scratch_dir}/work", f"{scratch_dir}/ck"

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)

    # First run: stop the job in the middle of a batch's writes.
    original = incremental_ingest.write_batch
    calls = {"n": 0}

    def failing(df, root, batch_id):
        calls["n"] += 1
        if batch_id == 2 and calls["n"] > 12:
            raise RuntimeError("stopped during a write (made up for the test)")
        original(df, root, batch_id)

    incremental_ingest.write_batch = failing
    try:
        q = incremental_ingest.run_incremental_ingest(spark, stream(), work, ck)
        with pytest.raises(Exception):
            q.awaitTermination()
    finally:
        incremental_ingest.write_batch = original
    # Restart from the checkpoint and finish.
    _drain(incremental_ingest.run_incremental_ingest(spark, stream(), work, ck))
    lake = f"{scratch_dir}/lake"
    got = {r.dataset: r.n_rows for r in incremental_ingest.finalize_ingest(spark, work, lake).collect()}
    want = {r.dataset: r.n_rows for r in queries.ingest_catalog_to_lake(spark, sf01).collect()}
    assert got == want
    moves = ingest.read_lake_dataset(spark, lake, "creature_moves")
    expected = queries.extract_moves(spark, sf01)
    assert moves.exceptAll(expected).count() == 0 and expected.exceptAll(moves).count() == 0


def test_fetch_monitor_with_late_rows_across_batches_and_a_restart(spark, sf01, scratch_dir):
    responses = read_table(spark, sf01, "api_responses")
    micros = responses.select(F.unix_micros("fetched_at").alias("us"))
    cuts = micros.approxQuantile("us", [0.25, 0.5, 0.75], 0.0)
    chunk = F.lit(0)
    for c in cuts:
        chunk = chunk + (F.unix_micros("fetched_at") > F.lit(int(c))).cast("int")
    # About one row in 40 is stored one batch late (less than a day late).
    late = (F.abs(F.xxhash64("url", "fetched_at")) % 40 == 0) & (chunk < 3)
    staged = responses.withColumn("_chunk", F.when(late, chunk + 1).otherwise(chunk))
    source = f"{scratch_dir}/source"
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    schema = responses.schema

    def add(i):
        staged.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(source)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        _drain(fetch_monitor.run_fetch_monitor(spark, stream, out, ck))

    add(0)
    add(1)
    run()
    add(2)
    add(3)
    run()
    assert_same(fetch_monitor.read_hourly_counts(spark, out), sf01, fetch_monitor.HOURLY_FETCH_COUNTS_SQL)


def test_fetch_monitor_counts_rows_stored_days_late(spark, sf01, scratch_dir):
    responses = read_table(spark, sf01, "api_responses")
    first_day = F.col("fetched_at") < F.lit("2026-12-02").cast("timestamp")
    # Made-up storage order: a few first-day fetches are stored after everything else.
    very_late = first_day & (F.abs(F.xxhash64("url")) % 20 == 0)
    source = f"{scratch_dir}/source"
    responses.where(~very_late).coalesce(1).write.parquet(source)
    responses.where(very_late).coalesce(1).write.mode("append").parquet(source)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    stream = spark.readStream.schema(responses.schema).option("maxFilesPerTrigger", 1).parquet(source)
    _drain(fetch_monitor.run_fetch_monitor(spark, stream, out, ck))
    assert_same(fetch_monitor.read_hourly_counts(spark, out), sf01, fetch_monitor.HOURLY_FETCH_COUNTS_SQL)


def test_fetch_monitor_with_a_watermark_delay(spark, sf01, scratch_dir):
    responses = read_table(spark, sf01, "api_responses")
    source = f"{scratch_dir}/source"
    midpoint = F.lit("2026-12-02").cast("timestamp")
    responses.where(F.col("fetched_at") < midpoint).coalesce(1).write.parquet(source)
    responses.where(F.col("fetched_at") >= midpoint).coalesce(1).write.mode("append").parquet(source)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    stream = spark.readStream.schema(responses.schema).option("maxFilesPerTrigger", 1).parquet(source)
    _drain(fetch_monitor.run_fetch_monitor(spark, stream, out, ck, delay="24 hours"))
    assert_same(fetch_monitor.read_hourly_counts(spark, out), sf01, fetch_monitor.HOURLY_FETCH_COUNTS_SQL)
