"""Every named query of the catalog as a function of ``(spark, folder)``.

``folder`` holds one Parquet table per name: the fetch log ``api_responses``,
the five warehouse tables and ``load_manifest``. Each function reads the tables
it needs and returns a lazy DataFrame; jobs that write (ingest, load, publish,
materialise) put their outputs in a fresh run folder under the session's
``spark.checkpoint.dir``, and return the report of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.operators import communities
from tallgrass.plans import (
    analytics, answer_log, clustered_tables, crawl, creature_documents, current, current_tables, estimates, ingest, load_history,
    load_sketches, move_sets, name_repairs, quality, questions, refresh, staging, type_suggestions,
)
from tallgrass.session import run_folder
from tallgrass.sources.tables import Warehouse, read_table, read_table_stream
from tallgrass.sources.warehouse import attach_folder, scratch_database
from tallgrass.streaming import current_state, fetch_monitor, incremental_ingest


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.current_fetches(_responses(spark, folder))


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


# -- fetch log -------------------------------------------------------------

def latest_fetch_per_url(spark, folder):
    """Current fetch of every URL with ``n_fetches``, its number of distinct fetches."""
    return crawl.latest_fetch_per_url(_responses(spark, folder))


def validate_detail_documents(spark, folder):
    """Current detail fetches that cannot be extracted, with the reason."""
    return crawl.validate_detail_documents(_current(spark, folder))


def parse_listing_pages(spark, folder):
    """Detail URLs announced by the current, successful listing pages: (resource, list_name, url)."""
    return crawl.parse_listing_pages(_current(spark, folder))


def _extract(spark, folder, dataset):
    return crawl.extract(crawl.checked_details(_current(spark, folder)), dataset)


def extract_entities(spark, folder):
    """The raw creature_info rows extracted from the usable current documents of the fetch log."""
    return _extract(spark, folder, "creature_info")


def extract_generations(spark, folder):
    """The raw creature_generations rows extracted from the usable current documents of the fetch log."""
    return _extract(spark, folder, "creature_generations")


def extract_moves(spark, folder):
    """The raw creature_moves rows extracted from the usable current documents of the fetch log."""
    return _extract(spark, folder, "creature_moves")


def extract_habitats(spark, folder):
    """The raw creature_habitats rows extracted from the usable current documents of the fetch log."""
    return _extract(spark, folder, "creature_habitats")


def extract_base_stats(spark, folder):
    """The raw creature_base_stats rows extracted from the usable current documents of the fetch log."""
    return _extract(spark, folder, "creature_base_stats")


def fetch_status_summary(spark, folder):
    """Fetches per (resource, kind, status): every fetch counts, retries and failures too."""
    return crawl.fetch_status_summary(_responses(spark, folder))


def refetch_queue(spark, folder):
    """Announced detail URLs without a usable current fetch: (url, resource, last_status, reason)."""
    return crawl.refetch_queue(_current(spark, folder))


# -- staging views -------------------------------------------------------------

def stg_generations(spark, folder):
    """Generation of each creature, matched through the species names of generation pages."""
    return staging.stg_generations(spark, _wh(spark, folder))


def stg_habitats(spark, folder):
    """Habitat of each creature, matched through the species names of habitat pages."""
    return staging.stg_habitats(spark, _wh(spark, folder))


def stg_moves(spark, folder):
    """Each creature's moves that have an accuracy, one row per creature, move and accuracy."""
    return staging.stg_moves(spark, _wh(spark, folder))


def stg_physical_stats(spark, folder):
    """Height and weight of each creature version, undoing the one-row-per-type layout."""
    return staging.stg_physical_stats(spark, _wh(spark, folder))


def stg_stats(spark, folder):
    """Base stats in long form, with the creature id taken from creature_info by name."""
    return staging.stg_stats(spark, _wh(spark, folder))


def stg_types(spark, folder):
    """One row per creature and type; a creature with no type keeps a null type."""
    return staging.stg_types(spark, _wh(spark, folder))


def preview_stg_moves(spark, folder):
    """The first ``limit`` rows of stg_moves in view order, numbered by ``rank``."""
    return staging.preview_stg_moves(spark, _wh(spark, folder))


# -- declared questions -----------------------------------------------------------

def count_by_generation(spark, folder):
    """Creatures per generation: distinct creature ids matched to each generation."""
    return questions.count_by_generation(spark, _wh(spark, folder))


def count_by_habitat(spark, folder):
    """Creatures per habitat: distinct creature ids matched to each habitat."""
    return questions.count_by_habitat(spark, _wh(spark, folder))


def type_distribution(spark, folder):
    """Creatures per type; a creature counts once under each type it ever had, null included."""
    return questions.type_distribution(spark, _wh(spark, folder))


def moves_per_entity(spark, folder):
    """Distinct moves with an accuracy per creature (id, name)."""
    return questions.moves_per_entity(spark, _wh(spark, folder))


def tallest(spark, folder):
    """Creature versions with the greatest height, ties included."""
    return questions.tallest(spark, _wh(spark, folder))


def heaviest(spark, folder):
    """Creature versions with the greatest weight, ties included."""
    return questions.heaviest(spark, _wh(spark, folder))


# -- current state -------------------------------------------------------------------

def upsert_current_entities(spark, folder):
    """Merge all loads of creature_info into a stored table with one row per creature; return it."""
    return current_tables.merge_entities(spark, _wh(spark, folder).info, f"{run_folder(spark, 'current')}/creatures")


def current_base_stats(spark, folder):
    """Merge all loads of base stats into a stored table with one row per creature and stat; return it."""
    return current_tables.merge_base_stats(spark, _wh(spark, folder).base_stats, f"{run_folder(spark, 'current')}/base_stats")


def entity_change_history(spark, folder):
    """Loads in which a creature's name, height or weight changed from its previous load."""
    return current.entity_change_history(_wh(spark, folder).info)


def move_accuracy_changes(spark, folder):
    """Loads in which a move's accuracy changed from its previous load."""
    return current.move_accuracy_changes(_wh(spark, folder).moves)


def new_creatures_per_load(spark, folder):
    """Per load: ids sent, ids new in it, and ids of the previous load it no longer sent."""
    return current.new_creatures_per_load(_wh(spark, folder).info)


def stats_wide(spark, folder):
    """Current base stats, one row per id and one column per stat."""
    return analytics.stats_wide(_wh(spark, folder).base_stats)


# -- data quality ----------------------------------------------------------------------

def orphan_names(spark, folder):
    """Member-table names equal to no creature_info name: (source, name, n_rows)."""
    return quality.orphan_names(_wh(spark, folder))


def dirty_names(spark, folder):
    """Distinct names with surrounding white space, upper case or non-ASCII characters."""
    return quality.dirty_names(_wh(spark, folder))


def entities_missing_from_views(spark, folder):
    """Creature ids absent from at least one of the name-joined views, with presence flags."""
    return quality.entities_missing_from_views(spark, _wh(spark, folder))


def staging_view_tests(spark, folder):
    """Schema tests on the full staging views: (view_name, test, columns, failures, passed)."""
    return quality.staging_view_tests(spark, _wh(spark, folder))


def null_accuracy_moves(spark, folder):
    """Moves with rows lacking an accuracy: (move_id, move_name, n_learners, always_null)."""
    return quality.null_accuracy_moves(_wh(spark, folder).moves)


def move_name_collisions(spark, folder):
    """Move names used by two or more move ids, with the ascending ids."""
    return quality.move_name_collisions(_wh(spark, folder).moves)


def entities_without_moves(spark, folder):
    """Distinct (id, name) of creatures whose name equals no learned_by."""
    return quality.entities_without_moves(_wh(spark, folder))


def load_row_counts(spark, folder):
    """Per table and load: rows appended, distinct rows among them, creatures covered."""
    return quality.load_row_counts(_wh(spark, folder))


def source_freshness(spark, folder):
    """Whether each warehouse table was loaded within ``max_age_hours`` of ``as_of``."""
    return quality.source_freshness(_wh(spark, folder))


def compact_repeated_loads(spark, folder):
    """Replace each warehouse table, attached to a fresh database, by its distinct rows; return the counts."""
    return quality.compact_repeated_loads(spark, _attached_database(spark, folder), run_folder(spark, "compacted"))


# -- analytics ---------------------------------------------------------------------------

def learners_per_move(spark, folder):
    """Per move id: smallest name, distinct learners and rows over all loads."""
    return analytics.learners_per_move(_wh(spark, folder).moves)


def most_learned_moves(spark, folder):
    """The ``k`` moves with the most distinct learners, ties at the cut included."""
    return analytics.most_learned_moves(_wh(spark, folder).moves)


def move_accuracy_histogram(spark, folder):
    """Distinct moves and learners per ten-point accuracy bucket; null accuracy is its own bucket."""
    return analytics.move_accuracy_histogram(_wh(spark, folder).moves)


def avg_accuracy_per_entity(spark, folder):
    """Per creature of the moves view: rows, mean and least accuracy."""
    return analytics.avg_accuracy_per_entity(spark, _wh(spark, folder))


def invert_move_learners(spark, folder):
    """Learner to moves: per learned_by, the sorted distinct (move_id, move_name, move_accuracy)."""
    return analytics.invert_move_learners(_wh(spark, folder).moves)


def moves_by_type(spark, folder):
    """Per type: distinct moves its creatures learn, and those no creature without the type learns."""
    return analytics.moves_by_type(spark, _wh(spark, folder))


def dual_type_share(spark, folder):
    """Share of creatures with 0, 1 and 2 current types, overall ('all') and per generation."""
    return analytics.dual_type_share(spark, _wh(spark, folder))


def type_pair_counts(spark, folder):
    """Creatures per combination of current types ('a/b', 'a' or '' for none)."""
    return analytics.type_pair_counts(_wh(spark, folder).info)


def weight_height_correlation_by_type(spark, folder):
    """Pearson correlation of current height and weight per current type."""
    return analytics.weight_height_correlation_by_type(_wh(spark, folder).info)


def physical_percentiles_by_generation(spark, folder):
    """Exact median and 90th percentile of current height and weight per generation."""
    return analytics.physical_percentiles_by_generation(spark, _wh(spark, folder))


def tallest_per_generation(spark, folder):
    """Per generation, the creatures with the greatest current height, ties included."""
    return analytics.tallest_per_generation(spark, _wh(spark, folder))


def habitat_type_matrix(spark, folder):
    """Distinct creatures per (habitat, type); a null type is its own group."""
    return analytics.habitat_type_matrix(spark, _wh(spark, folder))


def type_by_generation(spark, folder):
    """Distinct creatures per (generation, type); a null type is its own group."""
    return analytics.type_by_generation(spark, _wh(spark, folder))


def stat_summary_by_type(spark, folder):
    """Per (current type, stat): creatures, min, max, mean and sample standard deviation."""
    wh = _wh(spark, folder)
    return analytics.stat_summary_by_type(wh.info, wh.base_stats)


def stat_outliers(spark, folder):
    """Current stat values more than three population standard deviations from the stat's mean."""
    return analytics.stat_outliers(_wh(spark, folder).base_stats)


def top_stat_totals(spark, folder):
    """The ``k`` creatures with the greatest current stat total, ties at the cut included."""
    return analytics.top_stat_totals(_wh(spark, folder).base_stats)


def stat_total_rank_in_generation(spark, folder):
    """Rank of each creature's current stat total within each of its generations."""
    return analytics.stat_total_rank_in_generation(spark, _wh(spark, folder))


def entity_profile(spark, folder):
    """One wide row per current creature: physical values, types, generations,"""
    return analytics.entity_profile(spark, _wh(spark, folder))


def match_species_to_forms(spark, folder):
    """Species names of generation and habitat lists matched to creature ids, forms included."""
    return analytics.match_species_to_forms(_wh(spark, folder))


def crawl_vs_warehouse_diff(spark, folder):
    """Creatures new in the crawl, missing from it, or changed, against the warehouse's current values."""
    return analytics.crawl_vs_warehouse_diff(_responses(spark, folder), _wh(spark, folder).info)


# -- approximate answers and clustering --------------------------------------------------

def approx_learners_per_move(spark, folder):
    """Estimated distinct learners per move id (HLL sketch, exact for small moves, 0.8% error beyond)."""
    return estimates.approx_learners_per_move(_wh(spark, folder).moves)


def approx_count_by_generation(spark, folder):
    """Estimated distinct creatures per generation of the generations view."""
    return estimates.approx_count_by_generation(spark, _wh(spark, folder))


def approx_stat_quantiles(spark, folder):
    """Approximate quartiles and 90th percentile of each current base stat (rank error 1e-4)."""
    return estimates.approx_stat_quantiles(_wh(spark, folder).base_stats)


def approx_heavy_moves(spark, folder):
    """Moves that dominate the moves table, with their estimated share of rows, in one pass."""
    return estimates.approx_heavy_moves(_wh(spark, folder).moves)


def stat_clusters(spark, folder):
    """k-means archetypes of creatures by their six current base stats."""
    return analytics.stat_clusters(_wh(spark, folder).base_stats)


# -- jobs that write ------------------------------------------------------------------------

def ingest_catalog_to_lake(spark, folder):
    """Ingest the folder's fetch log into a fresh lake folder; returns (dataset, n_rows)."""
    return ingest.ingest_catalog_to_lake(spark, _responses(spark, folder), run_folder(spark, "lake"))


def materialize_staging_tables(spark, folder):
    """Store the six full views of the folder's warehouse tables as Parquet; returns (table_name, n_rows)."""
    return staging.materialize_views(spark, _wh(spark, folder), run_folder(spark, "staging"))


def _attached_database(spark, folder):
    database = scratch_database(spark, run_folder(spark, "catalog"))
    attach_folder(spark, folder, database)
    return database


def publish_staging_views(spark, folder):
    """Publish the six views over the folder's tables (attached as external tables); returns counts."""
    return staging.publish_views(spark, _attached_database(spark, folder))


def refresh_dashboard_answers(spark, folder):
    """Recompute the six answers into a dashboard table and return the stored table."""
    database = scratch_database(spark, run_folder(spark, "catalog"))
    return refresh.refresh_dashboard_answers(
        spark, _wh(spark, folder), f"{database}.{refresh.ANSWERS_TABLE}", run_folder(spark, "answers"))


# -- streams ---------------------------------------------------------------------------------

def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_fetch_status_by_hour(spark, folder):
    """Run the crawl monitor over the folder's fetch log as a stream; return the final counts."""
    root = run_folder(spark, "fetch-monitor")
    _run_stream(fetch_monitor.run_fetch_monitor(
        spark, read_table_stream(spark, folder, "api_responses"), f"{root}/out", f"{root}/checkpoint"))
    return fetch_monitor.read_hourly_counts(spark, f"{root}/out")


def stream_upsert_current_entities(spark, folder):
    """Merge the folder's creature_info, read as a stream, into the current-state table."""
    root = run_folder(spark, "current-entities")
    _run_stream(current_state.run_current_entities(
        spark, read_table_stream(spark, folder, "creature_info"), f"{root}/creatures", f"{root}/checkpoint"))
    return current_state.read_current_entities(spark, f"{root}/creatures")


def resume_ingest_after_stop(spark, folder):
    """Ingest the folder's fetch log as a checkpointed stream, then write the lake datasets."""
    root = run_folder(spark, "incremental-ingest")
    _run_stream(incremental_ingest.run_incremental_ingest(
        spark, read_table_stream(spark, folder, "api_responses"), root, f"{root}/checkpoint"))
    return incremental_ingest.finalize_ingest(spark, root, f"{root}/lake")


def predict_missing_types(spark, folder):
    """Suggest a type for creatures with none, from a model trained on typed creatures."""
    wh = _wh(spark, folder)
    return type_suggestions.predict_missing_types(wh.info, wh.base_stats, wh.moves)


def move_jaccard_neighbors(spark, folder):
    """For each learner, the ``k`` learners whose move sets are most similar (Jaccard)."""
    return analytics.move_jaccard_neighbors(_wh(spark, folder).moves)


def crawl_retry_outcomes(spark, folder):
    """How retries fared, per resource and kind of the fetch log."""
    return quality.crawl_retry_outcomes(_responses(spark, folder))


def load_run_reconciliation(spark, folder):
    """Each load request of the manifest with the warehouse load it produced."""
    return quality.load_run_reconciliation(read_table(spark, folder, "load_manifest"), _wh(spark, folder))


def generation_habitat_overlap(spark, folder):
    """Distinct creatures per (generation, habitat), through the two name-joined views."""
    return analytics.generation_habitat_overlap(spark, _wh(spark, folder))


def type_move_signature(spark, folder):
    """For each current type, the ``k`` moves its creatures learn most often relative to the catalog."""
    wh = _wh(spark, folder)
    return analytics.type_move_signature(wh.info, wh.moves)


def stale_documents(spark, folder):
    """Detail URLs whose current fetch is more than ``max_age_hours`` old, for partial recrawls."""
    return quality.stale_documents(crawl.current_fetches(_responses(spark, folder), ("resource", "kind", "status")))


def crawl_pace_by_resource(spark, folder):
    """Fetches, time span and fetches per minute of each resource."""
    return crawl.crawl_pace_by_resource(_responses(spark, folder))


def creature_origins(spark, folder):
    """Generations and habitats of every creature, alternate forms included, through its species."""
    return creature_documents.creature_origins(_current(spark, folder))


def form_differences(spark, folder):
    """How each alternate form differs from its species' base creature."""
    return creature_documents.form_differences(_current(spark, folder))


def move_strength_by_type(spark, folder):
    """How strong the moves are that each type's creatures learn; stores the attributes of all moves."""
    return creature_documents.move_strength_by_type(
        spark, _current(spark, folder), f"{run_folder(spark, 'moves')}/move_attributes")


def undominated_creatures(spark, folder):
    """Creatures that no other creature beats outright across all six current stats."""
    return analytics.undominated_creatures(_wh(spark, folder).base_stats)


def store_load_history(spark, folder):
    """Store each warehouse row once per unbroken run of loads; returns the history's size at every load."""
    return load_history.store_load_history(spark, _wh(spark, folder), run_folder(spark, "history"))


def track_dashboard_answers(spark, folder):
    """Every dashboard answer that a load added, removed or changed; stores the answers as they stand."""
    return answer_log.track_dashboard_answers(spark, _wh(spark, folder), run_folder(spark, "answers"))


def suggest_orphan_repairs(spark, folder):
    """For each name that matches no creature, the creature names at the least edit distance, up to 2."""
    wh = _wh(spark, folder)
    return name_repairs.suggest_repairs(quality.orphan_names(wh), wh.info)


def moves_learned_together(spark, folder):
    """Sets of moves that at least 2 percent of all learners learn, and how that compares with chance."""
    return move_sets.moves_learned_together(_wh(spark, folder).moves)


def creature_communities(spark, folder):
    """Creatures grouped into communities that learn the same moves; moves that many learn say little."""
    learned = _wh(spark, folder).moves.select(F.col("learned_by").alias("member"), F.col("move_id").alias("item"))
    return communities.communities(learned).withColumnsRenamed({"member": "creature_name", "n_members": "n_creatures"})


def approx_creatures_per_load_span(spark, folder):
    """Estimated distinct creatures of every table and span of loads, from one stored sketch for each load."""
    root = run_folder(spark, "load-sketches")
    load_sketches.sketch_loads(spark, _wh(spark, folder), root)
    return load_sketches.creatures_per_load_span(load_sketches.stored_sketches(spark, root))


def creature_lookup_cost(spark, folder):
    """Lay the warehouse tables out by creature; report how many rows a lookup reaches before and after."""
    root = run_folder(spark, "clustered-tables")
    warehouse = _wh(spark, folder)
    clustered_tables.cluster_by_creature(warehouse, root)
    return clustered_tables.lookup_cost(spark, warehouse, root)
