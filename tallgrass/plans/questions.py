"""The six declared questions of the catalog dashboard, and the table that feeds it.

Each question reads the full (unlimited) staging view it is about; see
:mod:`tallgrass.plans.staging`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.operators.ranking import rows_at_max
from tallgrass.plans.staging import (
    GENERATION_OF_EACH_CREATURE_SQL, HABITAT_OF_EACH_CREATURE_SQL, MOVES_WITH_ACCURACY_SQL,
    TYPES_OF_EACH_CREATURE_SQL, view_rows)
from tallgrass.sources.tables import Warehouse


def count_by_generation(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Creatures per generation: distinct creature ids matched to each generation."""
    return (view_rows(spark, wh, "stg_generations").groupBy("creature_generation")
            .agg(F.count_distinct("creature_id").alias("n_creatures")))


def count_by_habitat(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Creatures per habitat: distinct creature ids matched to each habitat."""
    return (view_rows(spark, wh, "stg_habitats").groupBy("creature_habitat")
            .agg(F.count_distinct("creature_id").alias("n_creatures")))


def type_distribution(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Creatures per type; a creature counts once under each type it ever had, null included."""
    return (view_rows(spark, wh, "stg_types").groupBy("creature_types")
            .agg(F.count_distinct("id").alias("n_creatures")))


def moves_per_entity(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Distinct moves with an accuracy per creature (id, name)."""
    return (view_rows(spark, wh, "stg_moves").groupBy("creature_id", "creature_name")
            .agg(F.count_distinct("creature_move").alias("n_moves")))


def _physical_at_max(wh: Warehouse, column: str, alias: str) -> DataFrame:
    # The greatest value of the view equals the greatest value of creature_info,
    # so the scalar is taken from one pruned column and the filter runs before
    # the distinct, which then sees only the tied rows.
    info = wh.info.select("id", F.col("name").alias("creature_name"), F.col(column).alias(alias))
    return rows_at_max(info, alias).distinct()


def tallest(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Creature versions with the greatest height, ties included."""
    return _physical_at_max(wh, "height", "creature_height")


def heaviest(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Creature versions with the greatest weight, ties included."""
    return _physical_at_max(wh, "weight", "creature_weight")


def dashboard_answers(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """All six answers stacked: (question, label, creature_id, value)."""
    def stacked(df, question, label, creature_id, value):
        return df.select(F.lit(question).alias("question"), F.col(label).cast("string").alias("label"),
                         creature_id.cast("bigint").alias("creature_id"),
                         F.col(value).cast("bigint").alias("value"))

    null_id = F.lit(None)
    parts = [
        stacked(count_by_generation(spark, wh), "generation", "creature_generation", null_id, "n_creatures"),
        stacked(count_by_habitat(spark, wh), "habitat", "creature_habitat", null_id, "n_creatures"),
        stacked(type_distribution(spark, wh), "type", "creature_types", null_id, "n_creatures"),
        stacked(moves_per_entity(spark, wh), "moves", "creature_name", F.col("creature_id"), "n_moves"),
        stacked(tallest(spark, wh), "tallest", "creature_name", F.col("id"), "creature_height"),
        stacked(heaviest(spark, wh), "heaviest", "creature_name", F.col("id"), "creature_weight"),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# Reference SQL (DuckDB) for the six questions, over the plain view readings.

CREATURES_PER_GENERATION_SQL = f"""
SELECT creature_generation, count(DISTINCT creature_id) AS n_creatures
FROM ({GENERATION_OF_EACH_CREATURE_SQL}) v GROUP BY creature_generation
"""

CREATURES_PER_HABITAT_SQL = f"""
SELECT creature_habitat, count(DISTINCT creature_id) AS n_creatures
FROM ({HABITAT_OF_EACH_CREATURE_SQL}) v GROUP BY creature_habitat
"""

CREATURES_PER_TYPE_SQL = f"""
SELECT creature_types, count(DISTINCT id) AS n_creatures
FROM ({TYPES_OF_EACH_CREATURE_SQL}) v GROUP BY creature_types
"""

MOVES_PER_CREATURE_SQL = f"""
SELECT creature_id, creature_name, count(DISTINCT creature_move) AS n_moves
FROM ({MOVES_WITH_ACCURACY_SQL}) v GROUP BY creature_id, creature_name
"""

TALLEST_SQL = """
SELECT DISTINCT id, name AS creature_name, height AS creature_height FROM creature_info
WHERE height = (SELECT max(height) FROM creature_info)
"""

HEAVIEST_SQL = """
SELECT DISTINCT id, name AS creature_name, weight AS creature_weight FROM creature_info
WHERE weight = (SELECT max(weight) FROM creature_info)
"""

DASHBOARD_ANSWERS_SQL = f"""
SELECT 'generation' AS question, creature_generation AS label, NULL::BIGINT AS creature_id,
       n_creatures AS value FROM ({CREATURES_PER_GENERATION_SQL})
UNION ALL SELECT 'habitat', creature_habitat, NULL, n_creatures FROM ({CREATURES_PER_HABITAT_SQL})
UNION ALL SELECT 'type', creature_types, NULL, n_creatures FROM ({CREATURES_PER_TYPE_SQL})
UNION ALL SELECT 'moves', creature_name, creature_id, n_moves FROM ({MOVES_PER_CREATURE_SQL})
UNION ALL SELECT 'tallest', creature_name, id, creature_height FROM ({TALLEST_SQL})
UNION ALL SELECT 'heaviest', creature_name, id, creature_weight FROM ({HEAVIEST_SQL})
"""
