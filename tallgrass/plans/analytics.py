"""Analytical questions beyond the declared six.

Inputs are the full staging views (:mod:`tallgrass.plans.staging`) and the
current-state tables (:mod:`tallgrass.plans.current`). Wherever a statistic is
taken per group of a low-cardinality key (a stat name, a type, a generation),
the group is reduced by partial aggregation or computed over small per-value
counts, never by a window that would put a whole group in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallgrass.functions.columns import clean_name
from tallgrass.operators.joins import sized_for_broadcast
from tallgrass.operators.kmeans import kmeans
from tallgrass.operators.ranking import rows_at_group_max, top_k_with_ties
from tallgrass.operators.similarity import top_k_jaccard
from tallgrass.operators.skyline import unbeaten
from tallgrass.plans import current as cur
from tallgrass.plans import questions
from tallgrass.plans.crawl import CREATURE_TYPE_ROWS_SQL, checked_details, current_fetches, extract
from tallgrass.plans.current import CURRENT_BASE_STATS_SQL, CURRENT_ENTITIES_SQL, STATS_WIDE_SQL
from tallgrass.plans.staging import (
    GENERATION_OF_EACH_CREATURE_SQL, HABITAT_OF_EACH_CREATURE_SQL, MOVES_WITH_ACCURACY_SQL,
    TYPES_OF_EACH_CREATURE_SQL, view_rows)
from tallgrass.session import checkpoint_root
from tallgrass.sources.tables import Warehouse


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def generation_ids(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Distinct (creature_id, creature_generation) of the generations view."""
    return view_rows(spark, wh, "stg_generations").select("creature_id", "creature_generation").distinct()


def current_types(info: DataFrame) -> DataFrame:
    """(id, type) for each element of a creature's current types."""
    return cur.upsert_current_entities(info).select("id", F.explode("types").alias("type"))


# -- moves ---------------------------------------------------------------------

def learners_per_move(moves: DataFrame) -> DataFrame:
    """Per move id: smallest name, distinct learners and rows over all loads."""
    return moves.groupBy("move_id").agg(
        F.min("move_name").alias("move_name"),
        F.count_distinct("learned_by").alias("n_learners"),
        F.count(F.lit(1)).alias("n_rows"))


def most_learned_moves(moves: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` moves with the most distinct learners, ties at the cut included."""
    ranked = top_k_with_ties(learners_per_move(moves), "n_learners", k)
    return ranked.select("rank", "move_id", "move_name", "n_learners")


def move_accuracy_histogram(moves: DataFrame) -> DataFrame:
    """Distinct moves and learners per ten-point accuracy bucket; null accuracy is its own bucket."""
    bucket = (F.floor(F.col("move_accuracy") / 10) * 10).cast("int")
    return (moves.select(bucket.alias("bucket_low"), "move_id", "learned_by")
            .groupBy("bucket_low").agg(F.count_distinct("move_id").alias("n_moves"),
                                       F.count_distinct("learned_by").alias("n_learners")))


def avg_accuracy_per_entity(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per creature of the moves view: rows, mean and least accuracy."""
    return view_rows(spark, wh, "stg_moves").groupBy("creature_id", "creature_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("move_accuracy").alias("mean_accuracy"),
        F.min("move_accuracy").alias("min_accuracy"))


def invert_move_learners(moves: DataFrame) -> DataFrame:
    """Learner to moves: per learned_by, the sorted distinct (move_id, move_name, move_accuracy).

    Sorted by move id, then name, then accuracy with nulls first. The set per
    learner holds one entry per distinct move version, and partial aggregation
    removes repeats before the shuffle.
    """
    move = F.struct("move_id", "move_name", "move_accuracy")
    per_learner = moves.groupBy("learned_by").agg(F.array_sort(F.collect_set(move)).alias("moves"))
    return per_learner.select(
        "learned_by", "moves",
        F.size(F.array_distinct(F.transform("moves", lambda m: m["move_id"]))).cast("bigint").alias("n_moves"))


def moves_by_type(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per type: distinct moves its creatures learn, and those no creature without the type learns.

    Creatures are the names of the types view that learn some move. A move is
    exclusive to a type when every one of its learners has that type, i.e.
    when its learners with the type are as many as all its learners.
    """
    types = view_rows(spark, wh, "stg_types")
    names = types.select(F.col("creature_name").alias("learned_by")).distinct()
    learner_moves = wh.moves.select("learned_by", "move_id").distinct().join(names, "learned_by", "left_semi")
    name_types = (types.where(F.col("creature_types").isNotNull())
                  .select(F.col("creature_name").alias("learned_by"), "creature_types").distinct())
    per_type_move = (learner_moves.join(name_types, "learned_by")
                     .groupBy("creature_types", "move_id").agg(F.count(F.lit(1)).alias("with_type")))
    per_move = learner_moves.groupBy("move_id").agg(F.count(F.lit(1)).alias("learners"))
    return (per_type_move.join(per_move, "move_id").groupBy("creature_types").agg(
        F.count(F.lit(1)).alias("n_moves"),
        F.count(F.when(F.col("with_type") == F.col("learners"), F.lit(1))).alias("n_exclusive")))


# -- types and physical values ------------------------------------------------------

def dual_type_share(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Share of creatures with 0, 1 and 2 current types, overall ('all') and per generation."""
    n_types = cur.upsert_current_entities(wh.info).select("id", F.size("types").alias("n_types"))
    overall = n_types.groupBy("n_types").agg(F.count(F.lit(1)).alias("n_creatures")) \
        .select(F.lit("all").alias("scope"), "n_types", "n_creatures")
    per_gen = (generation_ids(spark, wh).join(n_types, F.col("creature_id") == F.col("id"))
               .groupBy(F.col("creature_generation").alias("scope"), "n_types")
               .agg(F.count(F.lit(1)).alias("n_creatures")))
    # One row per (scope, n_types): the share's denominator is a window over these few rows.
    counts = overall.unionByName(per_gen)
    return counts.select("scope", F.col("n_types").cast("int").alias("n_types"), "n_creatures",
                         (F.col("n_creatures") / F.sum("n_creatures").over(Window.partitionBy("scope")))
                         .alias("share"))


def type_pair_counts(info: DataFrame) -> DataFrame:
    """Creatures per combination of current types ('a/b', 'a' or '' for none)."""
    current = cur.upsert_current_entities(info)
    return current.groupBy(F.array_join("types", "/").alias("combo"),
                           F.size("types").cast("int").alias("n_types")) \
        .agg(F.count(F.lit(1)).alias("n_creatures"))


def weight_height_correlation_by_type(info: DataFrame) -> DataFrame:
    """Pearson correlation of current height and weight per current type.

    Null for fewer than two creatures or a constant value.
    """
    current = cur.upsert_current_entities(info)
    points = current.select("height", "weight", F.explode("types").alias("type"))
    return points.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_creatures"),
        F.corr(F.col("height").cast("double"), F.col("weight").cast("double")).alias("corr")) \
        .select("type", "n_creatures", F.nanvl("corr", F.lit(None)).alias("corr"))


def physical_percentiles_by_generation(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Exact median and 90th percentile of current height and weight per generation.

    ``percentile`` keeps a count per distinct value and merges partial results,
    so a large generation does not have to fit in one task.
    """
    current = cur.upsert_current_entities(wh.info).select("id", "height", "weight")
    joined = generation_ids(spark, wh).join(current, F.col("creature_id") == F.col("id"))
    h = F.percentile(F.col("height"), F.array(F.lit(0.5), F.lit(0.9)))
    w = F.percentile(F.col("weight"), F.array(F.lit(0.5), F.lit(0.9)))
    agg = joined.groupBy("creature_generation").agg(
        F.count(F.lit(1)).alias("n_creatures"), h.alias("h"), w.alias("w"))
    return agg.select("creature_generation", "n_creatures",
                      F.col("h")[0].alias("height_p50"), F.col("h")[1].alias("height_p90"),
                      F.col("w")[0].alias("weight_p50"), F.col("w")[1].alias("weight_p90"))


def tallest_per_generation(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per generation, the creatures with the greatest current height, ties included."""
    current = cur.upsert_current_entities(wh.info).select("id", "name", "height")
    joined = (generation_ids(spark, wh).join(current, F.col("creature_id") == F.col("id"))
              .select("creature_generation", "id", "name", "height"))
    return rows_at_group_max(joined, ["creature_generation"], "height")


def _pair_counts(spark: SparkSession, wh: Warehouse, view: str, column: str) -> DataFrame:
    left = view_rows(spark, wh, view).select("creature_id", column)
    types = view_rows(spark, wh, "stg_types").select("id", "creature_types")
    return (left.join(types, F.col("creature_id") == F.col("id"))
            .groupBy(column, "creature_types").agg(F.count_distinct("creature_id").alias("n_creatures")))


def habitat_type_matrix(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Distinct creatures per (habitat, type); a null type is its own group."""
    return _pair_counts(spark, wh, "stg_habitats", "creature_habitat")


def type_by_generation(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Distinct creatures per (generation, type); a null type is its own group."""
    return _pair_counts(spark, wh, "stg_generations", "creature_generation")


# -- stats -----------------------------------------------------------------------

def stats_wide(base_stats: DataFrame) -> DataFrame:
    """Current base stats, one row per id and one column per stat."""
    return cur.stats_wide(cur.current_base_stats(base_stats), cur.STAT_NAMES)


def stat_summary_by_type(info: DataFrame, base_stats: DataFrame) -> DataFrame:
    """Per (current type, stat): creatures, min, max, mean and sample standard deviation."""
    values = cur.current_base_stats(base_stats).select("id", "base_stat_name", "base_stat")
    joined = current_types(info).join(values, "id")
    return joined.groupBy("type", "base_stat_name").agg(
        F.count_distinct("id").alias("n_creatures"),
        F.min("base_stat").alias("min_stat"), F.max("base_stat").alias("max_stat"),
        F.avg("base_stat").alias("mean_stat"), F.stddev_samp("base_stat").alias("sd_stat")) \
        .select("type", "base_stat_name", "n_creatures", "min_stat", "max_stat", "mean_stat",
                F.nanvl("sd_stat", F.lit(None)).alias("sd_stat"))


def stat_outliers(base_stats: DataFrame) -> DataFrame:
    """Current stat values more than three population standard deviations from the stat's mean.

    The per-stat moments are one row per stat name; they are size-checked and
    broadcast, so the large side is not shuffled on a handful of keys.
    """
    values = cur.current_base_stats(base_stats)
    moments = values.groupBy("base_stat_name").agg(
        F.avg("base_stat").alias("mean"), F.stddev_pop("base_stat").alias("sd"))
    joined = values.join(sized_for_broadcast(moments), "base_stat_name")
    z = (F.col("base_stat") - F.col("mean")) / F.col("sd")
    return (joined.where((F.col("sd") > 0) & (F.abs(F.col("base_stat") - F.col("mean")) > 3 * F.col("sd")))
            .select("id", "creature_name", "base_stat_name", "base_stat", z.alias("z")))


def top_stat_totals(base_stats: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` creatures with the greatest current stat total, ties at the cut included."""
    ranked = top_k_with_ties(stats_wide(base_stats), "stat_total", k)
    return ranked.select("rank", "id", "creature_name", "stat_total")


def stat_total_rank_in_generation(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rank of each creature's current stat total within each of its generations.

    Equal totals share a rank and the next rank skips (1, 1, 3); ``pct`` is
    (rank - 1) / (n - 1), 0 for a lone creature. Ranks come from counts per
    (generation, total): the window runs over distinct totals of a generation,
    not over its creatures, and the counts are joined back on (generation, total).
    """
    totals = stats_wide(wh.base_stats).where(F.col("stat_total").isNotNull()).select("id", "stat_total")
    pairs = generation_ids(spark, wh).join(totals, F.col("creature_id") == F.col("id")) \
        .select("creature_generation", "creature_id", "stat_total")
    counts = pairs.groupBy("creature_generation", "stat_total").agg(F.count(F.lit(1)).alias("n"))
    higher = (Window.partitionBy("creature_generation").orderBy(F.col("stat_total").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(
        "creature_generation", "stat_total",
        (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).cast("int").alias("rank"),
        F.sum("n").over(Window.partitionBy("creature_generation")).alias("n_gen"))
    pct = F.when(F.col("n_gen") > 1, (F.col("rank") - 1) / (F.col("n_gen") - 1)).otherwise(F.lit(0.0))
    return pairs.join(ranks, ["creature_generation", "stat_total"]).select(
        "creature_generation", "creature_id", "stat_total", "rank", pct.alias("pct"))


def entity_profile(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One wide row per current creature: physical values, types, generations,
    habitats, move count and current stat total."""
    current = cur.upsert_current_entities(wh.info).select("id", "name", "height", "weight", "types")
    gens = view_rows(spark, wh, "stg_generations").groupBy(F.col("creature_id").alias("id")) \
        .agg(F.array_sort(F.collect_set("creature_generation")).alias("generations"))
    habs = view_rows(spark, wh, "stg_habitats").groupBy(F.col("creature_id").alias("id")) \
        .agg(F.array_sort(F.collect_set("creature_habitat")).alias("habitats"))
    moves = questions.moves_per_entity(spark, wh).groupBy(F.col("creature_id").alias("id")) \
        .agg(F.sum("n_moves").alias("n_moves"))
    stats = cur.current_base_stats(wh.base_stats).groupBy("id").agg(F.sum("base_stat").alias("stat_total"))
    joined = (current.join(gens, "id", "left").join(habs, "id", "left")
              .join(moves, "id", "left").join(stats, "id", "left"))
    empty = F.array().cast("array<string>")
    return joined.select(
        "id", "name", "height", "weight", "types",
        F.coalesce("generations", empty).alias("generations"),
        F.coalesce("habitats", empty).alias("habitats"),
        F.coalesce("n_moves", F.lit(0)).cast("bigint").alias("n_moves"),
        F.col("stat_total").cast("bigint").alias("stat_total"))


# -- names and crawl comparison ------------------------------------------------------

def match_species_to_forms(wh: Warehouse) -> DataFrame:
    """Species names of generation and habitat lists matched to creature ids, forms included.

    Names are trimmed and lower-cased (accents kept). A creature matches a
    species when its name equals it or starts with it followed by '-'. Instead
    of a prefix (theta) join, every creature name is expanded into its prefixes
    that end at a '-' boundary, and these are equi-joined with the species.
    """
    species = (wh.generations.select("creature_name").unionByName(wh.habitats.select("creature_name"))
               .where(F.col("creature_name").isNotNull())
               .select(clean_name(F.col("creature_name")).alias("species")).distinct())
    creatures = wh.info.select("id", clean_name(F.col("name")).alias("name")).distinct()
    parts = F.split(F.col("name"), "-")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, 1, i), "-"))
    expanded = creatures.select("id", "name", F.explode(F.array_distinct(prefixes)).alias("species"))
    return (expanded.join(species, "species")
            .select("species", "id", "name", (F.col("name") == F.col("species")).alias("exact")))


def crawl_vs_warehouse_diff(responses: DataFrame, info: DataFrame) -> DataFrame:
    """Creatures new in the crawl, missing from it, or changed, against the warehouse's current values."""
    crawl = (extract(checked_details(current_fetches(responses)), "creature_info")
             .groupBy("id").agg(F.min(F.struct("name", "height", "weight")).alias("c")))
    current = cur.upsert_current_entities(info).select(
        "id", F.struct("name", "height", "weight").alias("o"))
    joined = crawl.join(current, "id", "full_outer")
    status = (F.when(F.col("o").isNull(), F.lit("new"))
              .when(F.col("c").isNull(), F.lit("missing"))
              .when(~F.col("c").eqNullSafe(F.col("o")), F.lit("changed")))
    return joined.select(
        "id", status.alias("status"),
        F.col("c.name").alias("name"), F.col("c.height").alias("height"), F.col("c.weight").alias("weight"),
        F.col("o.name").alias("old_name"), F.col("o.height").alias("old_height"),
        F.col("o.weight").alias("old_weight")).where(F.col("status").isNotNull())


def stat_clusters(base_stats: DataFrame, k: int = 8, max_rounds: int = 100) -> DataFrame:
    """k-means archetypes of creatures by their six current base stats.

    Points are the creatures whose six stats are all known. The initial centres
    are the points of the ``k`` smallest ids (a top-k, not a sort), so cluster
    numbers follow those ids. Output: (id, cluster, distance to its centre).
    """
    wide = stats_wide(base_stats)
    complete = reduce(lambda a, b: a & b, (F.col(s).isNotNull() for s in cur.STAT_NAMES))
    # Checkpointed once: the seeds and every round read the points, not the raw stats.
    checkpoint_root(base_stats.sparkSession)
    points = wide.where(complete).select("id", *cur.STAT_NAMES).checkpoint(eager=True)
    seeds = points.orderBy("id").limit(k).collect()
    result, _, _ = kmeans(points, "id", list(cur.STAT_NAMES),
                          [[r[s] for s in cur.STAT_NAMES] for r in seeds], max_rounds)
    return result


def move_jaccard_neighbors(moves: DataFrame, k: int = 5) -> DataFrame:
    """For each learner, the ``k`` learners whose move sets are most similar (Jaccard).

    Every move counts, including those nearly every creature learns; see
    :mod:`tallgrass.operators.similarity` for how learners are compared without
    pairing all that share such a move.
    """
    return top_k_jaccard(moves.select("learned_by", "move_id"), "learned_by", "move_id", k)


def undominated_creatures(base_stats: DataFrame) -> DataFrame:
    """Creatures that no other creature beats outright across all six current stats.

    A creature is beaten by one at least as high in every stat and higher in one.
    Creatures that lack a stat neither appear nor beat anyone.
    """
    wide = cur.stats_wide(cur.current_base_stats(base_stats), cur.STAT_NAMES)
    return unbeaten(wide, cur.STAT_NAMES).select("id", "creature_name", *cur.STAT_NAMES)


def generation_habitat_overlap(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Distinct creatures per (generation, habitat), through the two name-joined views."""
    gens = generation_ids(spark, wh)
    habs = view_rows(spark, wh, "stg_habitats").select("creature_id", "creature_habitat").distinct()
    return (gens.join(habs, "creature_id").groupBy("creature_generation", "creature_habitat")
            .agg(F.count(F.lit(1)).alias("n_creatures")))



def type_move_signature(info: DataFrame, moves: DataFrame, k: int = 5) -> DataFrame:
    """For each current type, the ``k`` moves its creatures learn most often relative to the catalog.

    Creatures are the current creatures (by name) that learn at least one move.
    For type T and move M, ``share_in_type`` is the fraction of T's creatures
    that learn M, ``share_overall`` the fraction of all creatures that do, and
    ``lift`` their ratio. Ranked per type by lift descending, then move id; the
    window runs over one row per (type, move), so its groups are bounded by
    the number of moves.
    """
    current = cur.upsert_current_entities(info).select(F.col("name").alias("learned_by"), "types")
    learned = moves.select("learned_by", "move_id").distinct().join(
        current.select("learned_by").distinct(), "learned_by", "left_semi")
    typed = current.select("learned_by", F.explode("types").alias("type")).distinct() \
        .join(learned.select("learned_by").distinct(), "learned_by", "left_semi")
    n_all = learned.select(F.count_distinct("learned_by")).scalar()
    per_move = learned.groupBy("move_id").agg(F.count(F.lit(1)).alias("n_move"))
    per_type = typed.groupBy("type").agg(F.count(F.lit(1)).alias("n_type"))
    pairs = (learned.join(typed, "learned_by").groupBy("type", "move_id")
             .agg(F.count(F.lit(1)).alias("n_with")))
    scored = (pairs.join(per_type, "type").join(per_move, "move_id")
              .select("type", "move_id", "n_with",
                      (F.col("n_with") / F.col("n_type")).alias("share_in_type"),
                      (F.col("n_move") / n_all).alias("share_overall")))
    scored = scored.withColumn("lift", F.col("share_in_type") / F.col("share_overall"))
    by_type = Window.partitionBy("type").orderBy(F.desc("lift"), "move_id")
    return (scored.withColumn("rank", F.row_number().over(by_type)).where(F.col("rank") <= k)
            .select("type", F.col("rank").cast("int").alias("rank"), "move_id", "n_with",
                    "share_in_type", "share_overall", "lift"))

# Reference SQL (DuckDB) for the questions above, composed from the plain view
# and current-state readings; tests compare the Spark plans with it.

LEARNERS_PER_MOVE_SQL = """
SELECT move_id, min(move_name) AS move_name, count(DISTINCT learned_by) AS n_learners,
       count(*) AS n_rows
FROM creature_moves GROUP BY move_id
"""

TOP_10_MOVES_BY_LEARNERS_SQL = f"""
SELECT * FROM (
  SELECT rank() OVER (ORDER BY n_learners DESC)::INTEGER AS rank, move_id, move_name, n_learners
  FROM ({LEARNERS_PER_MOVE_SQL}) l
) WHERE rank <= 10
"""

ACCURACY_BUCKETS_SQL = """
SELECT CAST(floor(move_accuracy / 10) * 10 AS INTEGER) AS bucket_low,
       count(DISTINCT move_id) AS n_moves, count(DISTINCT learned_by) AS n_learners
FROM creature_moves GROUP BY 1
"""

MEAN_ACCURACY_PER_CREATURE_SQL = f"""
SELECT creature_id, creature_name, count(*) AS n_rows, avg(move_accuracy) AS mean_accuracy,
       min(move_accuracy) AS min_accuracy
FROM ({MOVES_WITH_ACCURACY_SQL}) v GROUP BY creature_id, creature_name
"""

MOVES_OF_EACH_LEARNER_SQL = """
WITH d AS (SELECT DISTINCT learned_by, move_id, move_name, move_accuracy FROM creature_moves)
SELECT learned_by,
  list({'move_id': move_id, 'move_name': move_name, 'move_accuracy': move_accuracy}
       ORDER BY move_id, move_name, move_accuracy NULLS FIRST) AS moves,
  count(DISTINCT move_id) AS n_moves
FROM d GROUP BY learned_by
"""

MOVES_BY_TYPE_SQL = f"""
WITH t AS ({TYPES_OF_EACH_CREATURE_SQL}),
lm AS (
  SELECT DISTINCT m.learned_by AS name, m.move_id FROM creature_moves m
  WHERE m.learned_by IN (SELECT creature_name FROM t)
), nt AS (SELECT DISTINCT creature_name AS name, creature_types FROM t WHERE creature_types IS NOT NULL)
SELECT nt.creature_types, count(DISTINCT lm.move_id) AS n_moves,
  count(DISTINCT lm.move_id) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM lm o WHERE o.move_id = lm.move_id AND o.name NOT IN (
      SELECT n2.name FROM nt n2 WHERE n2.creature_types = nt.creature_types))) AS n_exclusive
FROM lm JOIN nt ON lm.name = nt.name
GROUP BY nt.creature_types
"""

TYPE_COUNT_SHARES_SQL = f"""
WITH c AS ({CURRENT_ENTITIES_SQL}),
g AS (SELECT DISTINCT creature_id, creature_generation FROM ({GENERATION_OF_EACH_CREATURE_SQL})),
s AS (
  SELECT 'all' AS scope, len(types) AS n_types FROM c
  UNION ALL SELECT g.creature_generation, len(c.types) FROM g JOIN c ON g.creature_id = c.id
)
SELECT scope, n_types::INTEGER AS n_types, count(*) AS n_creatures,
       count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share
FROM s GROUP BY scope, n_types
"""

TYPE_COMBINATIONS_SQL = f"""
SELECT array_to_string(types, '/') AS combo, len(types)::INTEGER AS n_types, count(*) AS n_creatures
FROM ({CURRENT_ENTITIES_SQL}) c GROUP BY 1, 2
"""

HEIGHT_WEIGHT_CORRELATION_SQL = f"""
WITH p AS (SELECT unnest(types) AS type, height, weight FROM ({CURRENT_ENTITIES_SQL}) c)
SELECT type, count(*) AS n_creatures,
  CASE WHEN count(*) < 2 OR stddev_pop(height) = 0 OR stddev_pop(weight) = 0 THEN NULL
       ELSE corr(height, weight) END AS corr
FROM p GROUP BY type
"""

PHYSICAL_PERCENTILES_SQL = f"""
WITH c AS ({CURRENT_ENTITIES_SQL}),
g AS (SELECT DISTINCT creature_id, creature_generation FROM ({GENERATION_OF_EACH_CREATURE_SQL}))
SELECT g.creature_generation, count(*) AS n_creatures,
  quantile_cont(c.height, 0.5) AS height_p50, quantile_cont(c.height, 0.9) AS height_p90,
  quantile_cont(c.weight, 0.5) AS weight_p50, quantile_cont(c.weight, 0.9) AS weight_p90
FROM g JOIN c ON g.creature_id = c.id GROUP BY g.creature_generation
"""

TALLEST_PER_GENERATION_SQL = f"""
WITH c AS ({CURRENT_ENTITIES_SQL}),
g AS (SELECT DISTINCT creature_id, creature_generation FROM ({GENERATION_OF_EACH_CREATURE_SQL})),
j AS (SELECT g.creature_generation, c.id, c.name, c.height FROM g JOIN c ON g.creature_id = c.id)
SELECT * FROM j WHERE height = (SELECT max(height) FROM j j2 WHERE j2.creature_generation = j.creature_generation)
"""

HABITAT_TYPE_COUNTS_SQL = f"""
SELECT h.creature_habitat, t.creature_types, count(DISTINCT h.creature_id) AS n_creatures
FROM ({HABITAT_OF_EACH_CREATURE_SQL}) h JOIN ({TYPES_OF_EACH_CREATURE_SQL}) t ON h.creature_id = t.id
GROUP BY 1, 2
"""

GENERATION_TYPE_COUNTS_SQL = f"""
SELECT g.creature_generation, t.creature_types, count(DISTINCT g.creature_id) AS n_creatures
FROM ({GENERATION_OF_EACH_CREATURE_SQL}) g JOIN ({TYPES_OF_EACH_CREATURE_SQL}) t ON g.creature_id = t.id
GROUP BY 1, 2
"""

STAT_SUMMARY_BY_TYPE_SQL = f"""
WITH t AS (SELECT id, unnest(types) AS type FROM ({CURRENT_ENTITIES_SQL}) c),
s AS ({CURRENT_BASE_STATS_SQL})
SELECT t.type, s.base_stat_name, count(DISTINCT t.id) AS n_creatures, min(s.base_stat) AS min_stat,
       max(s.base_stat) AS max_stat, avg(s.base_stat) AS mean_stat, stddev_samp(s.base_stat) AS sd_stat
FROM t JOIN s ON t.id = s.id GROUP BY 1, 2
"""

STAT_OUTLIERS_SQL = f"""
WITH s AS ({CURRENT_BASE_STATS_SQL}),
m AS (SELECT base_stat_name, avg(base_stat) AS mean, stddev_pop(base_stat) AS sd FROM s GROUP BY 1)
SELECT s.id, s.creature_name, s.base_stat_name, s.base_stat, (s.base_stat - m.mean) / m.sd AS z
FROM s JOIN m USING (base_stat_name)
WHERE m.sd > 0 AND abs(s.base_stat - m.mean) > 3 * m.sd
"""

TOP_20_STAT_TOTALS_SQL = f"""
SELECT * FROM (
  SELECT rank() OVER (ORDER BY stat_total DESC)::INTEGER AS rank, id, creature_name, stat_total
  FROM ({STATS_WIDE_SQL}) w WHERE stat_total IS NOT NULL
) WHERE rank <= 20
"""

STAT_TOTAL_RANKS_SQL = f"""
WITH w AS ({STATS_WIDE_SQL}),
g AS (SELECT DISTINCT creature_id, creature_generation FROM ({GENERATION_OF_EACH_CREATURE_SQL})),
j AS (SELECT g.creature_generation, g.creature_id, w.stat_total FROM g JOIN w ON g.creature_id = w.id
      WHERE w.stat_total IS NOT NULL)
SELECT creature_generation, creature_id, stat_total,
  rank() OVER (PARTITION BY creature_generation ORDER BY stat_total DESC)::INTEGER AS rank,
  coalesce((rank() OVER (PARTITION BY creature_generation ORDER BY stat_total DESC) - 1)
           / nullif(count(*) OVER (PARTITION BY creature_generation) - 1, 0), 0.0) AS pct
FROM j
"""

ENTITY_PROFILE_SQL = f"""
WITH c AS ({CURRENT_ENTITIES_SQL}),
g AS (SELECT creature_id AS id, list_sort(list(DISTINCT creature_generation)) AS generations
      FROM ({GENERATION_OF_EACH_CREATURE_SQL}) GROUP BY 1),
h AS (SELECT creature_id AS id, list_sort(list(DISTINCT creature_habitat)) AS habitats
      FROM ({HABITAT_OF_EACH_CREATURE_SQL}) GROUP BY 1),
m AS (SELECT creature_id AS id, count(DISTINCT (creature_name, creature_move)) AS n_moves
      FROM ({MOVES_WITH_ACCURACY_SQL}) GROUP BY 1),
s AS (SELECT id, sum(base_stat) AS stat_total FROM ({CURRENT_BASE_STATS_SQL}) GROUP BY 1)
SELECT c.id, c.name, c.height, c.weight, c.types,
  coalesce(g.generations, []::VARCHAR[]) AS generations, coalesce(h.habitats, []::VARCHAR[]) AS habitats,
  coalesce(m.n_moves, 0) AS n_moves, s.stat_total
FROM c LEFT JOIN g ON g.id = c.id LEFT JOIN h ON h.id = c.id LEFT JOIN m ON m.id = c.id
LEFT JOIN s ON s.id = c.id
"""

SPECIES_TO_FORMS_SQL = """
WITH sp AS (
  SELECT DISTINCT lower(regexp_replace(creature_name, '^\\s+|\\s+$', '', 'g')) AS species FROM (
    SELECT creature_name FROM creature_generations UNION ALL SELECT creature_name FROM creature_habitats)
  WHERE creature_name IS NOT NULL
), cr AS (
  SELECT DISTINCT id, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name FROM creature_info
)
SELECT sp.species, cr.id, cr.name, cr.name = sp.species AS exact
FROM sp JOIN cr ON cr.name = sp.species OR starts_with(cr.name, sp.species || '-')
"""

_CRAWL_VS_WAREHOUSE_TEMPLATE = f"""
WITH cr AS (
  SELECT id, name, height, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY name, height, weight) AS rn
    FROM (SELECT DISTINCT id, name, height, weight FROM ({{crawl_entities}})))
  WHERE rn = 1
), cu AS ({CURRENT_ENTITIES_SQL})
SELECT coalesce(cr.id, cu.id) AS id,
  CASE WHEN cu.id IS NULL THEN 'new' WHEN cr.id IS NULL THEN 'missing' ELSE 'changed' END AS status,
  cr.name, cr.height, cr.weight, cu.name AS old_name, cu.height AS old_height, cu.weight AS old_weight
FROM cr FULL OUTER JOIN cu ON cr.id = cu.id
WHERE cr.id IS NULL OR cu.id IS NULL
   OR cr.name IS DISTINCT FROM cu.name OR cr.height IS DISTINCT FROM cu.height
   OR cr.weight IS DISTINCT FROM cu.weight
"""

CRAWL_VS_WAREHOUSE_SQL = _CRAWL_VS_WAREHOUSE_TEMPLATE.replace("{crawl_entities}", CREATURE_TYPE_ROWS_SQL)


# Reference SQL (DuckDB): the same neighbours by comparing every pair of learners
# that share a move (usable as a test at small scale only).
MOVE_SET_NEIGHBORS_SQL = """
WITH s AS (SELECT DISTINCT learned_by, move_id FROM creature_moves),
sz AS (SELECT learned_by, count(*) AS n FROM s GROUP BY 1),
inter AS (
  SELECT x.learned_by AS a, y.learned_by AS b, count(*) AS i
  FROM s x JOIN s y ON x.move_id = y.move_id AND x.learned_by <> y.learned_by GROUP BY 1, 2
), sim AS (
  SELECT a, b, i / (sa.n + sb.n - i) AS similarity
  FROM inter JOIN sz sa ON sa.learned_by = a JOIN sz sb ON sb.learned_by = b
), r AS (
  SELECT a AS learned_by, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank,
         b AS neighbor, similarity FROM sim
)
SELECT learned_by, rank::INTEGER AS rank, neighbor, similarity FROM r WHERE rank <= 5
"""


GENERATION_HABITAT_OVERLAP_SQL = f"""
SELECT g.creature_generation, h.creature_habitat, count(DISTINCT g.creature_id) AS n_creatures
FROM ({GENERATION_OF_EACH_CREATURE_SQL}) g JOIN ({HABITAT_OF_EACH_CREATURE_SQL}) h
  ON g.creature_id = h.creature_id
GROUP BY 1, 2
"""


TYPE_MOVE_SIGNATURE_SQL = f"""
WITH c AS ({CURRENT_ENTITIES_SQL}),
lm AS (SELECT DISTINCT learned_by, move_id FROM creature_moves WHERE learned_by IN (SELECT name FROM c)),
creatures AS (SELECT DISTINCT learned_by FROM lm),
t AS (
  SELECT DISTINCT c.name AS learned_by, unnest(c.types) AS type FROM c
  WHERE c.name IN (SELECT learned_by FROM creatures)
),
pairs AS (
  SELECT t.type, lm.move_id, count(*) AS n_with FROM lm JOIN t USING (learned_by)
  GROUP BY 1, 2
),
scored AS (
  SELECT p.type, p.move_id, p.n_with,
    p.n_with / (SELECT count(*) FROM t t2 WHERE t2.type = p.type) AS share_in_type,
    (SELECT count(*) FROM lm l2 WHERE l2.move_id = p.move_id) / (SELECT count(*) FROM creatures) AS share_overall
  FROM pairs p
), ranked AS (
  SELECT *, share_in_type / share_overall AS lift,
    row_number() OVER (PARTITION BY type ORDER BY share_in_type / share_overall DESC, move_id) AS rank
  FROM scored
)
SELECT type, rank::INTEGER AS rank, move_id, n_with, share_in_type, share_overall, lift
FROM ranked WHERE rank <= 5
"""

UNDOMINATED_CREATURES_SQL = f"""
WITH w AS (
  SELECT * FROM ({STATS_WIDE_SQL})
  WHERE vigor + might + guard + focus + resolve + haste IS NOT NULL
)
SELECT id, creature_name, vigor, might, guard, focus, resolve, haste FROM w
WHERE NOT EXISTS (
  SELECT 1 FROM w AS o
  WHERE o.vigor >= w.vigor AND o.might >= w.might AND o.guard >= w.guard AND o.focus >= w.focus
    AND o.resolve >= w.resolve AND o.haste >= w.haste AND o.stat_total > w.stat_total)
"""
