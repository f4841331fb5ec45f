"""Current state from the append-only warehouse.

Every load appends a whole crawl, so the warehouse keeps each creature's
versions side by side. These jobs reduce the loads to current values and find
the loads in which values changed. Each reduction is one aggregation keyed by
the entity with partial aggregation, so repeated rows and repeated loads
collapse before the shuffle; per-entity collections hold at most one entry per
load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The six base stats every creature document carries, in document order.
STAT_NAMES = ("vigor", "might", "guard", "focus", "resolve", "haste")


def _latest_first(ts: str) -> F.Column:
    """A sort key under which the greatest timestamp comes first."""
    return (-F.unix_micros(F.col(ts))).alias("_latest")


def upsert_current_entities(info: DataFrame) -> DataFrame:
    """One row per creature id with its latest values.

    The current rows of an id are those at its greatest ``loaded_at``; name,
    height and weight come from the smallest (name, height, weight) among them
    and ``types`` is the ascending array of their distinct non-null types.
    ``first_loaded_at``, ``last_loaded_at`` and ``n_loads`` describe the id's
    loads. The result is the same whether loads are merged all at once or one
    at a time (see :mod:`tallgrass.plans.current_tables`).
    """
    return current_entities_from_summary(entity_summary(info))


def current_entities_from_summary(per_id: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The current-state table of a per-id summary, with the summary's columns ``keep``."""
    current_types = F.transform(
        F.filter("typed", lambda t: t["loaded_at"] == F.col("last_loaded_at")), lambda t: t["types"])
    return per_id.select(
        "id", F.col("v.name").alias("name"), F.col("v.height").alias("height"),
        F.col("v.weight").alias("weight"),
        F.array_sort(F.array_distinct(current_types)).alias("types"),
        "first_loaded_at", "last_loaded_at",
        F.size("loads").cast("bigint").alias("n_loads"), *keep,
    )


def summary_of_current(table: DataFrame) -> DataFrame:
    """The per-id summary that a current-state table with ``loads`` was made from."""
    latest = (-F.unix_micros(F.col("last_loaded_at"))).alias("_latest")
    return table.select(
        "id", F.struct(latest, "name", "height", "weight").alias("v"), "first_loaded_at", "last_loaded_at", "loads",
        F.transform("types", lambda t: F.struct(F.col("last_loaded_at").alias("loaded_at"), t.alias("types"))).alias("typed"))


def entity_summary(info: DataFrame) -> DataFrame:
    """Mergeable per-id summary: the current-state table plus the state a merge needs."""
    return info.groupBy("id").agg(
        F.min(F.struct(_latest_first("loaded_at"), "name", "height", "weight")).alias("v"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.collect_set("loaded_at").alias("loads"),
        F.collect_set(F.when(F.col("types").isNotNull(), F.struct("loaded_at", "types"))).alias("typed"),
    )


def merge_entity_summaries(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge two per-id summaries (state and a new batch's) into one.

    Both inputs have the columns of :func:`entity_summary`. An id present in
    only one side keeps its summary; otherwise the later version wins, equal
    load times keep the smaller version, load sets are united and type entries
    are kept only for the id's latest load. Applying this batch by batch, in
    any order, gives the summary of all rows together.
    """
    s, b = state.alias("s"), batch.alias("b")
    joined = s.join(b, F.col("s.id").eqNullSafe(F.col("b.id")), "full_outer")

    def pick(col):
        return F.coalesce(F.col(f"s.{col}"), F.col(f"b.{col}"))

    last = F.greatest(F.col("s.last_loaded_at"), F.col("b.last_loaded_at"))
    typed = F.array_union(F.coalesce(F.col("s.typed"), F.array()), F.coalesce(F.col("b.typed"), F.array()))
    merged = joined.select(
        F.coalesce(F.col("s.id"), F.col("b.id")).alias("id"),
        F.when(F.col("s.v").isNull(), F.col("b.v")).when(F.col("b.v").isNull(), F.col("s.v"))
        .otherwise(F.least(F.col("s.v"), F.col("b.v"))).alias("v"),
        F.least(F.col("s.first_loaded_at"), F.col("b.first_loaded_at")).alias("first_loaded_at"),
        F.coalesce(last, pick("last_loaded_at")).alias("last_loaded_at"),
        F.array_union(F.coalesce(F.col("s.loads"), F.array()), F.coalesce(F.col("b.loads"), F.array())).alias("loads"),
        typed.alias("typed"),
    )
    return merged.withColumn(
        "typed", F.filter("typed", lambda t: t["loaded_at"] == F.col("last_loaded_at")))


def current_base_stats(base_stats: DataFrame) -> DataFrame:
    """One row per (id, base_stat_name) with its value at the latest load.

    Among the rows at the greatest ``loaded_at`` of the pair, ``base_stat`` is
    the greatest and ``creature_name`` the smallest.
    """
    per_stat = base_stats.groupBy("id", "base_stat_name").agg(
        F.max(F.struct("loaded_at", "base_stat")).alias("s"),
        F.min(F.struct(_latest_first("loaded_at"), "creature_name")).alias("n"),
    )
    return per_stat.select(
        "id", "base_stat_name", F.col("n.creature_name").alias("creature_name"),
        F.col("s.base_stat").alias("base_stat"), F.col("s.loaded_at").alias("loaded_at"))


def entity_change_history(info: DataFrame) -> DataFrame:
    """Loads in which a creature's name, height or weight changed from its previous load.

    Each (id, loaded_at) is first reduced to its smallest (name, height, weight);
    the window then runs over one row per load of an id, so its groups are
    bounded by the number of loads.
    """
    versions = info.groupBy("id", "loaded_at").agg(
        F.min(F.struct("name", "height", "weight")).alias("v"))
    by_load = Window.partitionBy("id").orderBy("loaded_at")
    with_prev = versions.select(
        "id", "loaded_at", "v",
        F.lag("loaded_at").over(by_load).alias("prev_loaded_at"),
        F.lag("v").over(by_load).alias("pv"))
    changed = with_prev.where(F.col("prev_loaded_at").isNotNull() & ~F.col("v").eqNullSafe(F.col("pv")))
    return changed.select(
        "id", "loaded_at", "prev_loaded_at",
        F.col("v.name").alias("name"), F.col("pv.name").alias("prev_name"),
        F.col("v.height").alias("height"), F.col("pv.height").alias("prev_height"),
        F.col("v.weight").alias("weight"), F.col("pv.weight").alias("prev_weight"))


def move_accuracy_changes(moves: DataFrame) -> DataFrame:
    """Loads in which a move's accuracy changed from its previous load.

    A load's accuracy is the smallest with nulls first: null if any row of the
    move at that load has none. Null and a number differ; two nulls are equal.
    """
    per_load = moves.groupBy("move_id", "loaded_at").agg(
        F.max(F.col("move_accuracy").isNull()).alias("has_null"),
        F.min("move_accuracy").alias("min_acc"),
        F.min("move_name").alias("move_name"))
    acc = F.when(~F.col("has_null"), F.col("min_acc"))
    by_load = Window.partitionBy("move_id").orderBy("loaded_at")
    with_prev = per_load.select(
        "move_id", "loaded_at", "move_name", acc.alias("accuracy"),
        F.lag("loaded_at").over(by_load).alias("prev_loaded_at"),
        F.lag(acc).over(by_load).alias("prev_accuracy"))
    return (with_prev.where(F.col("prev_loaded_at").isNotNull()
                            & ~F.col("accuracy").eqNullSafe(F.col("prev_accuracy")))
            .select("move_id", "loaded_at", "move_name", "prev_accuracy", "accuracy"))


def new_creatures_per_load(info: DataFrame) -> DataFrame:
    """Per load: ids sent, ids new in it, and ids of the previous load it no longer sent.

    Loads are the distinct ``loaded_at`` values. An id's own next load (a window
    over one row per load of the id) is compared with the load that follows
    globally. Only the list of loads, one row per load, is ordered in a single
    task.
    """
    id_loads = info.select("id", "loaded_at").distinct()
    loads = id_loads.select("loaded_at").distinct()
    next_load = loads.select(
        "loaded_at",
        F.lead("loaded_at").over(Window.orderBy("loaded_at")).alias("next_load"))
    per_id = Window.partitionBy("id").orderBy("loaded_at")
    marked = id_loads.select(
        "id", "loaded_at",
        F.lead("loaded_at").over(per_id).alias("own_next"),
        F.lag("loaded_at").over(per_id).alias("own_prev"))
    # One row per load: AQE broadcasts it at run time when it is small.
    marked = marked.join(next_load, "loaded_at")
    new_counts = (marked.where(F.col("own_prev").isNull()).groupBy("loaded_at")
                  .agg(F.count(F.lit(1)).alias("n_new")))
    dropped = marked.where(F.col("next_load").isNotNull()
                           & ~F.col("own_next").eqNullSafe(F.col("next_load")))
    dropped_counts = (dropped.groupBy(F.col("next_load").alias("loaded_at"))
                      .agg(F.count(F.lit(1)).alias("n_dropped")))
    sent = id_loads.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("n_ids"))
    return (sent.join(new_counts, "loaded_at", "left").join(dropped_counts, "loaded_at", "left")
            .select("loaded_at", "n_ids",
                    F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
                    F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped")))


def stats_wide(current_stats: DataFrame, stat_names: tuple[str, ...]) -> DataFrame:
    """Current base stats pivoted to one row per id with one column per stat name.

    Other stat names are ignored. ``stat_total`` sums the non-null stat columns
    and is null when all are null. The pivot values are given, so no pass is
    spent discovering them.
    """
    columns = [F.max(F.when(F.col("base_stat_name") == s, F.col("base_stat"))).alias(s)
               for s in stat_names]
    wide = current_stats.groupBy("id").agg(F.min("creature_name").alias("creature_name"), *columns)
    any_value = F.lit(False)
    total = F.lit(0)
    for s in stat_names:
        any_value = any_value | F.col(s).isNotNull()
        total = total + F.coalesce(F.col(s), F.lit(0))
    return wide.withColumn("stat_total", F.when(any_value, total).cast("bigint"))


# Reference SQL (DuckDB) for the reductions above, written with plain window
# functions over the warehouse tables; tests compare the Spark plans with it.

CURRENT_ENTITIES_SQL = """
WITH l AS (
  SELECT id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
         count(DISTINCT loaded_at) AS n_loads
  FROM creature_info GROUP BY id
), c AS (
  SELECT i.* FROM creature_info i JOIN l ON i.id = l.id AND i.loaded_at = l.last_loaded_at
), v AS (
  SELECT id, name, height, weight,
         row_number() OVER (PARTITION BY id ORDER BY name, height, weight) AS rn
  FROM c
), t AS (
  SELECT id, list_sort(list(DISTINCT types) FILTER (WHERE types IS NOT NULL)) AS types
  FROM c GROUP BY id
)
SELECT l.id, v.name, v.height, v.weight, coalesce(t.types, []::VARCHAR[]) AS types,
       l.first_loaded_at, l.last_loaded_at, l.n_loads
FROM l JOIN v ON l.id = v.id AND v.rn = 1 LEFT JOIN t ON t.id = l.id
"""

CURRENT_BASE_STATS_SQL = """
WITH l AS (
  SELECT id, base_stat_name, max(loaded_at) AS loaded_at FROM creature_base_stats
  GROUP BY id, base_stat_name
)
SELECT s.id, s.base_stat_name, min(s.creature_name) AS creature_name, max(s.base_stat) AS base_stat,
       l.loaded_at
FROM creature_base_stats s JOIN l
  ON s.id = l.id AND s.base_stat_name = l.base_stat_name AND s.loaded_at = l.loaded_at
GROUP BY s.id, s.base_stat_name, l.loaded_at
"""

ENTITY_CHANGES_SQL = """
WITH v AS (
  SELECT id, loaded_at, name, height, weight,
         row_number() OVER (PARTITION BY id, loaded_at ORDER BY name, height, weight) AS rn
  FROM creature_info
), p AS (
  SELECT id, loaded_at, name, height, weight,
         lag(loaded_at) OVER w AS prev_loaded_at, lag(name) OVER w AS prev_name,
         lag(height) OVER w AS prev_height, lag(weight) OVER w AS prev_weight
  FROM v WHERE rn = 1
  WINDOW w AS (PARTITION BY id ORDER BY loaded_at)
)
SELECT id, loaded_at, prev_loaded_at, name, prev_name, height, prev_height, weight, prev_weight
FROM p
WHERE prev_loaded_at IS NOT NULL
  AND (name IS DISTINCT FROM prev_name OR height IS DISTINCT FROM prev_height
       OR weight IS DISTINCT FROM prev_weight)
"""

MOVE_ACCURACY_CHANGES_SQL = """
WITH a AS (
  SELECT move_id, loaded_at, min(move_name) AS move_name,
         CASE WHEN bool_or(move_accuracy IS NULL) THEN NULL ELSE min(move_accuracy) END AS accuracy
  FROM creature_moves GROUP BY move_id, loaded_at
), p AS (
  SELECT *, lag(loaded_at) OVER w AS prev_loaded_at, lag(accuracy) OVER w AS prev_accuracy
  FROM a WINDOW w AS (PARTITION BY move_id ORDER BY loaded_at)
)
SELECT move_id, loaded_at, move_name, prev_accuracy, accuracy FROM p
WHERE prev_loaded_at IS NOT NULL AND accuracy IS DISTINCT FROM prev_accuracy
"""

NEW_AND_DROPPED_PER_LOAD_SQL = """
WITH il AS (SELECT DISTINCT id, loaded_at FROM creature_info),
loads AS (
  SELECT loaded_at, lag(loaded_at) OVER (ORDER BY loaded_at) AS prev_load
  FROM (SELECT DISTINCT loaded_at FROM il)
), firsts AS (SELECT id, min(loaded_at) AS first_at FROM il GROUP BY id)
SELECT l.loaded_at,
  (SELECT count(*) FROM il WHERE il.loaded_at = l.loaded_at) AS n_ids,
  (SELECT count(*) FROM firsts f WHERE f.first_at = l.loaded_at) AS n_new,
  (SELECT count(*) FROM il p WHERE p.loaded_at = l.prev_load
     AND NOT EXISTS (SELECT 1 FROM il c WHERE c.id = p.id AND c.loaded_at = l.loaded_at)) AS n_dropped
FROM loads l
"""

STATS_WIDE_SQL = """
WITH l AS (
  SELECT id, base_stat_name, max(loaded_at) AS loaded_at FROM creature_base_stats
  GROUP BY id, base_stat_name
), c AS (
  SELECT s.id, s.base_stat_name, min(s.creature_name) AS creature_name, max(s.base_stat) AS base_stat
  FROM creature_base_stats s JOIN l
    ON s.id = l.id AND s.base_stat_name = l.base_stat_name AND s.loaded_at = l.loaded_at
  GROUP BY s.id, s.base_stat_name
), w AS (
  SELECT id, min(creature_name) AS creature_name,
    max(base_stat) FILTER (WHERE base_stat_name = 'vigor') AS vigor,
    max(base_stat) FILTER (WHERE base_stat_name = 'might') AS might,
    max(base_stat) FILTER (WHERE base_stat_name = 'guard') AS guard,
    max(base_stat) FILTER (WHERE base_stat_name = 'focus') AS focus,
    max(base_stat) FILTER (WHERE base_stat_name = 'resolve') AS resolve,
    max(base_stat) FILTER (WHERE base_stat_name = 'haste') AS haste
  FROM c GROUP BY id
)
SELECT *, CASE WHEN coalesce(vigor, might, guard, focus, resolve, haste) IS NULL THEN NULL
  ELSE coalesce(vigor, 0) + coalesce(might, 0) + coalesce(guard, 0) + coalesce(focus, 0)
       + coalesce(resolve, 0) + coalesce(haste, 0) END AS stat_total
FROM w
"""
