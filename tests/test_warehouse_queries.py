"""Current-state merges, quality reports and analytical questions against reference SQL."""

from __future__ import annotations

import pytest

from tallgrass import queries
from tallgrass.plans import analytics, crawl, current, quality
from tests.compare import assert_same

CASES = [
    (queries.upsert_current_entities, current.CURRENT_ENTITIES_SQL),
    (queries.current_base_stats, current.CURRENT_BASE_STATS_SQL),
    (queries.entity_change_history, current.ENTITY_CHANGES_SQL),
    (queries.move_accuracy_changes, current.MOVE_ACCURACY_CHANGES_SQL),
    (queries.new_creatures_per_load, current.NEW_AND_DROPPED_PER_LOAD_SQL),
    (queries.stats_wide, current.STATS_WIDE_SQL),
    (queries.orphan_names, quality.ORPHAN_NAMES_SQL),
    (queries.dirty_names, quality.DIRTY_NAMES_SQL),
    (queries.null_accuracy_moves, quality.MOVES_WITHOUT_ACCURACY_SQL),
    (queries.move_name_collisions, quality.SHARED_MOVE_NAMES_SQL),
    (queries.entities_without_moves, quality.CREATURES_WITHOUT_MOVES_SQL),
    (queries.load_row_counts, quality.ROWS_PER_LOAD_SQL),
    (queries.compact_repeated_loads, quality.REPEATED_ROWS_SQL),
    (queries.entities_missing_from_views, quality.VIEW_PRESENCE_SQL),
    (queries.learners_per_move, analytics.LEARNERS_PER_MOVE_SQL),
    (queries.most_learned_moves, analytics.TOP_10_MOVES_BY_LEARNERS_SQL),
    (queries.move_accuracy_histogram, analytics.ACCURACY_BUCKETS_SQL),
    (queries.avg_accuracy_per_entity, analytics.MEAN_ACCURACY_PER_CREATURE_SQL),
    (queries.invert_move_learners, analytics.MOVES_OF_EACH_LEARNER_SQL),
    (queries.moves_by_type, analytics.MOVES_BY_TYPE_SQL),
    (queries.dual_type_share, analytics.TYPE_COUNT_SHARES_SQL),
    (queries.type_pair_counts, analytics.TYPE_COMBINATIONS_SQL),
    (queries.weight_height_correlation_by_type, analytics.HEIGHT_WEIGHT_CORRELATION_SQL),
    (queries.physical_percentiles_by_generation, analytics.PHYSICAL_PERCENTILES_SQL),
    (queries.tallest_per_generation, analytics.TALLEST_PER_GENERATION_SQL),
    (queries.habitat_type_matrix, analytics.HABITAT_TYPE_COUNTS_SQL),
    (queries.type_by_generation, analytics.GENERATION_TYPE_COUNTS_SQL),
    (queries.stat_summary_by_type, analytics.STAT_SUMMARY_BY_TYPE_SQL),
    (queries.stat_outliers, analytics.STAT_OUTLIERS_SQL),
    (queries.top_stat_totals, analytics.TOP_20_STAT_TOTALS_SQL),
    (queries.stat_total_rank_in_generation, analytics.STAT_TOTAL_RANKS_SQL),
    (queries.entity_profile, analytics.ENTITY_PROFILE_SQL),
    (queries.match_species_to_forms, analytics.SPECIES_TO_FORMS_SQL),
    (queries.crawl_vs_warehouse_diff, analytics.CRAWL_VS_WAREHOUSE_SQL),
    (queries.crawl_retry_outcomes, quality.CRAWL_RETRY_OUTCOMES_SQL),
    (queries.load_run_reconciliation, quality.LOAD_RUN_RECONCILIATION_SQL),
    (queries.generation_habitat_overlap, analytics.GENERATION_HABITAT_OVERLAP_SQL),
    (queries.type_move_signature, analytics.TYPE_MOVE_SIGNATURE_SQL),
    (queries.stale_documents, quality.STALE_DOCUMENTS_SQL),
    (queries.crawl_pace_by_resource, crawl.CRAWL_PACE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, folder_name, query, sql):
    folder = f"{data_dir}/{folder_name}"
    assert_same(query(spark, folder), folder, sql)
