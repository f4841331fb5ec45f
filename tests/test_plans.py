"""Physical plans: pushdown and pruning reach the scan, previews are top-k,
JSON bodies are parsed once, and views and questions run without Python."""

from __future__ import annotations

import re

import pytest

from tallgrass import queries
from tallgrass.plans import quality
from tallgrass.plans.current import upsert_current_entities
from tallgrass.session import run_folder
from tallgrass.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _current_creatures(spark, folder):
    return upsert_current_entities(read_table(spark, folder, "creature_info"))


def test_moves_view_pushes_the_filter_and_prunes_columns(spark, sf01):
    plan = _plan(queries.stg_moves(spark, sf01))
    assert "IsNotNull(move_accuracy)" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("loaded_at" not in s and "move_id" not in s for s in schemas)


def test_preview_is_a_top_k(spark, sf01):
    assert "TakeOrderedAndProject" in _plan(queries.preview_stg_moves(spark, sf01))


@pytest.mark.parametrize("query", [queries.stg_generations, queries.stg_habitats, queries.stg_moves,
                                   queries.stg_physical_stats, queries.stg_stats, queries.stg_types,
                                   queries.count_by_generation, queries.count_by_habitat,
                                   queries.type_distribution, queries.moves_per_entity,
                                   queries.tallest, queries.heaviest, _current_creatures])
def test_views_and_questions_run_in_the_jvm(spark, sf01, query):
    plan = _plan(query(spark, sf01))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_downstream_questions_drop_the_view_sort(spark, sf01):
    assert "rangepartitioning" not in _plan(queries.count_by_generation(spark, sf01))


def test_load_counts_shuffle_each_table_once(spark, sf01):
    # Besides the rows themselves only one row for each task and load is shuffled.
    assert _plan(queries.load_row_counts(spark, sf01)).count("Exchange hashpartitioning") == 10


def test_rewrite_takes_more_tasks_for_more_rows(spark, sf01, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_A_TASK", 1000, raising=False)
    database = queries._attached_database(spark, sf01)
    quality.compact_repeated_loads(spark, database, run_folder(spark, "compacted"))
    assert len(spark.table(f"{database}.creature_moves").inputFiles()) > 50
