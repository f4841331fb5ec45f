"""Stored current-state tables merged load by load, and compaction of the tables themselves."""

from __future__ import annotations

import pytest

from tallgrass.plans import current, current_tables, quality
from tallgrass.sources.tables import read_table
from tallgrass.sources.warehouse import append_to_table, scratch_database


def _same(got, want) -> bool:
    return got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


@pytest.mark.parametrize("table,merge,at_once", [
    ("creature_info", current_tables.merge_entities, current.upsert_current_entities),
    ("creature_base_stats", current_tables.merge_base_stats, current.current_base_stats),
])
def test_merging_loads_in_any_order_equals_all_at_once(spark, odd, scratch_dir, table, merge, at_once):
    rows = read_table(spark, odd, table)
    loads = [r[0] for r in rows.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    assert len(loads) > 2
    # The second load comes late and twice.
    for load in [loads[0], *loads[2:], loads[1], loads[1]]:
        merged = merge(spark, rows.where(rows.loaded_at == load), f"{scratch_dir}/{table}")
    assert _same(merged, at_once(rows))


def test_a_merge_keeps_ids_that_a_load_no_longer_sends(spark, scratch_dir):
    schema = "id bigint, name string, height bigint, weight bigint, types string, loaded_at timestamp_ltz"
    cast = "timestamp'2024-01-0{} 00:00:00'"

    def load(day, *ids):
        return spark.createDataFrame([(i, f"n{i}-{day}", 1, 1, None) for i in ids], schema.rsplit(",", 1)[0]).selectExpr(
            "*", f"{cast.format(day)} AS loaded_at")

    current_tables.merge_entities(spark, load(1, 1, 2), f"{scratch_dir}/t")
    got = current_tables.merge_entities(spark, load(2, 2, 3), f"{scratch_dir}/t")
    assert {(r.id, r.name, r.n_loads) for r in got.collect()} == {(1, "n1-1", 1), (2, "n2-2", 2), (3, "n3-2", 1)}


def test_compaction_replaces_the_tables(spark, odd, scratch_dir):
    database = scratch_database(spark, scratch_dir)
    tables = ("creature_info", "creature_generations", "creature_moves", "creature_habitats", "creature_base_stats")
    for t in tables:
        for _ in range(2):
            append_to_table(spark, read_table(spark, odd, t), f"{database}.{t}")
    report = {r.table_name: r for r in quality.compact_repeated_loads(spark, database, f"{scratch_dir}/v").collect()}
    for t in tables:
        given = read_table(spark, odd, t)
        assert report[t].n_rows == 2 * given.count()
        assert _same(spark.table(f"{database}.{t}"), given.distinct())
    # Later appends go to the compacted table.
    append_to_table(spark, read_table(spark, odd, tables[0]), f"{database}.{tables[0]}")
    assert spark.table(f"{database}.{tables[0]}").count() == report[tables[0]].n_distinct + report[tables[0]].n_rows // 2
