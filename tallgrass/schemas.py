"""Fixed schemas of the fetch log, the raw datasets and the warehouse tables.

Every extractor returns exactly these columns and types, so an empty crawl still
produces typed, empty datasets, and a warehouse append can be checked column by
column against its target table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fetch log: one row per recorded HTTP response.
API_RESPONSES = T.StructType([
    T.StructField("resource", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
])

# The five raw datasets, as one crawl produces them (no load time yet).
CREATURE_INFO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("height", T.LongType()),
    T.StructField("weight", T.LongType()),
    T.StructField("types", T.StringType()),
])
CREATURE_GENERATIONS = T.StructType([
    T.StructField("generation_name", T.StringType()),
    T.StructField("creature_name", T.StringType()),
])
CREATURE_MOVES = T.StructType([
    T.StructField("learned_by", T.StringType()),
    T.StructField("move_id", T.LongType()),
    T.StructField("move_name", T.StringType()),
    T.StructField("move_accuracy", T.DoubleType()),
])
CREATURE_HABITATS = T.StructType([
    T.StructField("habitat", T.StringType()),
    T.StructField("creature_name", T.StringType()),
])
CREATURE_BASE_STATS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("creature_name", T.StringType()),
    T.StructField("base_stat_name", T.StringType()),
    T.StructField("base_stat", T.LongType()),
])

RAW_DATASETS: dict[str, T.StructType] = {
    "creature_info": CREATURE_INFO,
    "creature_generations": CREATURE_GENERATIONS,
    "creature_moves": CREATURE_MOVES,
    "creature_habitats": CREATURE_HABITATS,
    "creature_base_stats": CREATURE_BASE_STATS,
}

# Quarantined fetches: detail documents that cannot be extracted.
QUARANTINE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

LOADED_AT = T.StructField("loaded_at", T.TimestampType())


def warehouse_schema(table: str) -> T.StructType:
    """A warehouse table is its raw dataset plus the load time of each append."""
    return T.StructType(list(RAW_DATASETS[table].fields) + [LOADED_AT])


WAREHOUSE_TABLES = tuple(RAW_DATASETS)

LOAD_MANIFEST = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])
