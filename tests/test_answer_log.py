"""Answers and their log after each load, against a full recomputation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallgrass import queries
from tallgrass.plans import answer_log
from tallgrass.plans.questions import dashboard_answers
from tallgrass.sources.tables import Warehouse
from tests.compare import assert_same


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_log_of_all_loads_matches_its_reference(spark, data_dir, folder_name):
    assert_same(queries.track_dashboard_answers(spark, f"{data_dir}/{folder_name}"), f"{data_dir}/{folder_name}", answer_log.CHANGED_ANSWERS_SQL)


def test_taking_in_load_after_load_equals_a_full_recomputation(spark, sf001, scratch_dir):
    wh = Warehouse.from_folder(spark, sf001)
    days = sorted({r[0] for t in wh.by_name().values() for r in t.select(F.to_date("loaded_at")).distinct().collect()})

    def rows(condition) -> Warehouse:
        return Warehouse(*(t.where(condition) for t in wh.by_name().values()))

    for first, last in ((days[0], days[2]), (days[3], days[3]), (days[3], days[3]), (days[4], days[-1])):
        day = F.to_date("loaded_at")
        log = answer_log.track_dashboard_answers(spark, rows(day.between(first, last)), scratch_dir)
        expected = dashboard_answers(spark, rows(day <= last))
        found = answer_log.current_answers(spark, scratch_dir)
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    whole = queries.track_dashboard_answers(spark, sf001)
    assert log.exceptAll(whole).isEmpty() and log.count() == whole.count()
