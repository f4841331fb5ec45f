"""Answers that need more of the documents than the raw datasets keep.

Extraction drops the species a creature document names and the power, pp and
priority of a move document. These jobs read them from the usable documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.functions.columns import id_from_url
from tallgrass.functions.json_checks import INTEGER_TYPES, document_value
from tallgrass.plans.crawl import (
    CREATURE_TYPE_ROWS_SQL, GENERATION_SPECIES_ROWS_SQL, HABITAT_SPECIES_ROWS_SQL, MOVE_LEARNER_ROWS_SQL,
    USABLE_DOCUMENTS_SQL, checked_details, extract_entities, extract_generations, extract_habitats, extract_moves,
    usable_documents)
from tallgrass.sources.lake import write_version


def _typed(value: Column, path: str, json_types: tuple[str, ...], ddl: str) -> Column:
    """The value at ``path`` if its JSON type is one of ``json_types``, else null."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found).isin(*json_types), F.try_variant_get(found, "$", ddl))


def _integer(value: Column, path: str) -> Column:
    return _typed(value, path, INTEGER_TYPES, "bigint")


def _creatures(checked: DataFrame) -> DataFrame:
    """One row per usable creature document: url, id, name, species and the decoded ``doc``."""
    doc = F.col("doc")
    return usable_documents(checked, "creature").select(
        "url", document_value(doc, "$.id", "bigint").alias("id"), document_value(doc, "$.name", "string").alias("name"),
        _typed(doc["species"], "$.name", ("STRING",), "string").alias("species"), "doc")


def creature_origins(current: DataFrame) -> DataFrame:
    """Generations and habitats of every creature, through the species its document names.

    An alternate form has another name than its species, so joining by the
    creature's own name loses it. Both arrays are ascending and distinct, and
    empty when the species is missing or in no list.
    """
    checked = checked_details(current)
    generations = (extract_generations(checked).groupBy(F.col("creature_name").alias("species"))
                   .agg(F.array_sort(F.collect_set("generation_name")).alias("generations")))
    habitats = (extract_habitats(checked).groupBy(F.col("creature_name").alias("species"))
                .agg(F.array_sort(F.collect_set("habitat")).alias("habitats")))
    none = F.array().cast("array<string>")
    return (_creatures(checked).drop("doc").join(generations, "species", "left").join(habitats, "species", "left")
            .select("url", "id", "name", "species", F.coalesce("generations", none).alias("generations"),
                    F.coalesce("habitats", none).alias("habitats")))


def form_differences(current: DataFrame) -> DataFrame:
    """How each alternate form differs from its species' base creature.

    The base is the creature of the species with the least id, then url. The
    differences are the form's value minus the base's; ``types_gained`` are types
    that only the form has, ``types_lost`` those that only the base has.
    """
    doc = F.col("doc")
    stats = F.transform(document_value(doc, "$.stats", "array<variant>"), lambda s: _integer(s, "$.base_stat"))
    types = F.transform(document_value(doc, "$.types", "array<variant>"),
                        lambda t: F.try_variant_get(t, "$.type.name", "string"))
    creatures = _creatures(checked_details(current)).where(F.col("species").isNotNull()).select(
        "url", "species", "id", "name",
        document_value(doc, "$.height", "bigint").alias("height"),
        document_value(doc, "$.weight", "bigint").alias("weight"),
        F.aggregate(stats, F.lit(0).cast("bigint"), lambda total, s: total + F.coalesce(s, F.lit(0))).alias("stat_total"),
        F.array_compact(types).alias("types"))
    base = creatures.groupBy("species").agg(
        F.min(F.struct("id", "url", "height", "weight", "stat_total", "types")).alias("base"))
    forms = creatures.join(base, "species").where(F.col("url") != F.col("base.url"))
    return forms.select(
        "url", "species", "id", "name", F.col("base.id").alias("base_id"),
        *((F.col(c) - F.col(f"base.{c}")).alias(f"{c}_diff") for c in ("height", "weight", "stat_total")),
        F.array_sort(F.array_except("types", "base.types")).alias("types_gained"),
        F.array_sort(F.array_except("base.types", "types")).alias("types_lost"))


def move_attributes(checked: DataFrame) -> DataFrame:
    """One row per move id: the greatest power, pp and priority of its documents, null where none has an integer."""
    return usable_documents(checked, "move").groupBy(id_from_url(F.col("url")).alias("move_id")).agg(
        *(F.max(_integer(F.col("doc")[key], "$")).alias(key) for key in ("power", "pp", "priority")))


def move_strength_by_type(spark: SparkSession, current: DataFrame, attributes_path: str) -> DataFrame:
    """How strong the moves are that each type's creatures learn.

    The attributes of all moves are stored as a new version of the dataset at
    ``attributes_path``. Learners count under each of their types; moves without a
    power and learners without a typed creature of the same name do not count.
    """
    checked = checked_details(current)
    attributes = spark.read.parquet(write_version(move_attributes(checked), attributes_path))
    learned = extract_moves(checked).select("learned_by", "move_id").distinct()
    powers = learned.join(attributes.where(F.col("power").isNotNull()).select("move_id", "power"), "move_id")
    types = (extract_entities(checked).where(F.col("types").isNotNull())
             .select(F.col("name").alias("learned_by"), F.col("types").alias("type")).distinct())
    typed = powers.join(types, "learned_by")
    by_learner = typed.groupBy("type", "learned_by").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("power").alias("total"), F.max("power").alias("best"))
    strength = by_learner.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_creatures"), (F.sum("total") / F.sum("pairs")).alias("mean_power"),
        F.avg("best").alias("mean_best_power"))
    moves = typed.select("type", "move_id").distinct().groupBy("type").agg(F.count(F.lit(1)).alias("n_moves"))
    return strength.join(moves, "type").select("type", "n_creatures", "n_moves", "mean_power", "mean_best_power")


# Reference SQL (DuckDB) for the answers above; tests compare the Spark plans with it.

CREATURE_ORIGINS_SQL = f"""
WITH c AS (
  SELECT url, CAST(json_extract(doc, '$.id') AS BIGINT) AS id, json_extract_string(doc, '$.name') AS name,
    CASE WHEN json_type(doc, '$.species.name') = 'VARCHAR' THEN json_extract_string(doc, '$.species.name') END AS species
  FROM ({USABLE_DOCUMENTS_SQL}) WHERE resource = 'creature'
), g AS (
  SELECT creature_name, list_sort(list(DISTINCT generation_name)) AS names
  FROM ({GENERATION_SPECIES_ROWS_SQL}) GROUP BY creature_name
), h AS (
  SELECT creature_name, list_sort(list(DISTINCT habitat)) AS names FROM ({HABITAT_SPECIES_ROWS_SQL}) GROUP BY creature_name
)
SELECT url, id, name, species, coalesce(g.names, []::VARCHAR[]) AS generations, coalesce(h.names, []::VARCHAR[]) AS habitats
FROM c LEFT JOIN g ON g.creature_name = species LEFT JOIN h ON h.creature_name = species
"""

FORM_DIFFERENCES_SQL = f"""
WITH c AS (
  SELECT url, json_extract_string(doc, '$.species.name') AS species, CAST(json_extract(doc, '$.id') AS BIGINT) AS id,
    json_extract_string(doc, '$.name') AS name, CAST(json_extract(doc, '$.height') AS BIGINT) AS height,
    CAST(json_extract(doc, '$.weight') AS BIGINT) AS weight,
    coalesce(list_sum([CAST(s AS BIGINT) FOR s IN json_extract(doc, '$.stats[*].base_stat')
                       IF json_type(s) IN ('BIGINT', 'UBIGINT')]), 0) AS stat_total,
    [t FOR t IN json_extract_string(doc, '$.types[*].type.name') IF t IS NOT NULL] AS types
  FROM ({USABLE_DOCUMENTS_SQL}) WHERE resource = 'creature' AND json_type(doc, '$.species.name') = 'VARCHAR'
), ranked AS (SELECT *, row_number() OVER (PARTITION BY species ORDER BY id, url) AS place FROM c)
SELECT f.url, f.species, f.id, f.name, b.id AS base_id, f.height - b.height AS height_diff,
  f.weight - b.weight AS weight_diff, f.stat_total - b.stat_total AS stat_total_diff,
  list_sort(list_distinct([t FOR t IN f.types IF NOT list_contains(b.types, t)])) AS types_gained,
  list_sort(list_distinct([t FOR t IN b.types IF NOT list_contains(f.types, t)])) AS types_lost
FROM ranked f JOIN ranked b ON f.species = b.species AND b.place = 1 WHERE f.place > 1
"""

MOVE_STRENGTH_BY_TYPE_SQL = f"""
WITH power AS (
  SELECT CAST(id_segment AS BIGINT) AS move_id, max(CAST(json_extract(doc, '$.power') AS BIGINT)) AS power
  FROM ({USABLE_DOCUMENTS_SQL}) WHERE resource = 'move' AND json_type(doc, '$.power') IN ('BIGINT', 'UBIGINT') GROUP BY 1
), pairs AS (
  SELECT DISTINCT type, learned_by, move_id, power
  FROM ({MOVE_LEARNER_ROWS_SQL}) JOIN power USING (move_id)
  JOIN (SELECT name, types AS type FROM ({CREATURE_TYPE_ROWS_SQL}) WHERE types IS NOT NULL) ON name = learned_by
), best AS (SELECT type, learned_by, max(power) AS power FROM pairs GROUP BY ALL)
SELECT type, count(DISTINCT learned_by) AS n_creatures, count(DISTINCT move_id) AS n_moves, avg(power) AS mean_power,
  (SELECT avg(power) FROM best WHERE best.type = pairs.type) AS mean_best_power
FROM pairs GROUP BY type
"""
