"""The fetch-log reductions, extractors, staging views and declared questions
against reference SQL, on the regular tables and on the odd tables (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from tallgrass import queries
from tallgrass.plans import crawl, questions, staging
from tests.compare import assert_same

CASES = [
    (queries.latest_fetch_per_url, crawl.LATEST_FETCH_PER_URL_SQL),
    (queries.validate_detail_documents, crawl.DETAIL_REJECTIONS_SQL),
    (queries.extract_entities, crawl.CREATURE_TYPE_ROWS_SQL),
    (queries.extract_generations, crawl.GENERATION_SPECIES_ROWS_SQL),
    (queries.extract_moves, crawl.MOVE_LEARNER_ROWS_SQL),
    (queries.extract_habitats, crawl.HABITAT_SPECIES_ROWS_SQL),
    (queries.extract_base_stats, crawl.BASE_STAT_ROWS_SQL),
    (queries.parse_listing_pages, crawl.LISTED_DETAIL_URLS_SQL),
    (queries.fetch_status_summary, crawl.FETCHES_BY_STATUS_SQL),
    (queries.refetch_queue, crawl.REFETCH_QUEUE_SQL),
    (queries.stg_generations, staging.GENERATION_OF_EACH_CREATURE_SQL),
    (queries.stg_habitats, staging.HABITAT_OF_EACH_CREATURE_SQL),
    (queries.stg_moves, staging.MOVES_WITH_ACCURACY_SQL),
    (queries.stg_physical_stats, staging.PHYSICAL_VERSIONS_SQL),
    (queries.stg_stats, staging.STATS_BY_NAME_SQL),
    (queries.stg_types, staging.TYPES_OF_EACH_CREATURE_SQL),
    (queries.preview_stg_moves, staging.FIRST_100_MOVES_SQL),
    (queries.count_by_generation, questions.CREATURES_PER_GENERATION_SQL),
    (queries.count_by_habitat, questions.CREATURES_PER_HABITAT_SQL),
    (queries.type_distribution, questions.CREATURES_PER_TYPE_SQL),
    (queries.moves_per_entity, questions.MOVES_PER_CREATURE_SQL),
    (queries.tallest, questions.TALLEST_SQL),
    (queries.heaviest, questions.HEAVIEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, folder_name, query, sql):
    folder = f"{data_dir}/{folder_name}"
    n = assert_same(query(spark, folder), folder, sql)
    assert n > 0
