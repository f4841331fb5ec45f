"""Clustered tables hold the same rows, and a lookup reads few of them."""

from __future__ import annotations

import pytest

from tallgrass import queries
from tallgrass.plans import clustered_tables
from tallgrass.sources.tables import Warehouse
from tallgrass.sources.warehouse import NAME_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rows_are_kept_and_found(spark, data_dir, folder, scratch_dir):
    wh = Warehouse.from_folder(spark, f"{data_dir}/{folder}")
    root = f"{scratch_dir}/{folder}"
    clustered_tables.cluster_by_creature(wh, root)
    for name, table in clustered_tables.clustered_tables(spark, root).items():
        assert sorted(map(str, table.collect())) == sorted(map(str, wh.by_name()[name].collect()))
    creature = wh.moves.where("learned_by IS NOT NULL").agg({"learned_by": "max"}).first()[0]
    for name, found in clustered_tables.creature_rows(spark, root, creature).items():
        assert found.count() == wh.by_name()[name].where(f"{NAME_COLUMNS[name]} = '{creature}'").count()


def test_lookups_reach_few_rows(spark, sf01):
    costs = {r.table_name: r for r in queries.creature_lookup_cost(spark, sf01).collect()}
    assert costs.keys() == NAME_COLUMNS.keys()
    for r in costs.values():
        assert r.n_files >= 8
        assert r.rows_per_lookup < 0.25 * r.rows_per_lookup_before
