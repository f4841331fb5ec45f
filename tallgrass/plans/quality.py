"""Data-quality reports over the warehouse and the staging views.

The staging joins match member tables to creatures by exact name and drop
whatever does not match. These reports make the losses visible: names that
match nothing, names that break the naming form, creatures missing from views,
schema tests on the views, moves the views drop, and load reconciliation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallgrass.functions.columns import (clean_name, has_non_ascii, has_surrounding_space, has_upper_case,
                                         name_problems, table_name_from_path)
from tallgrass.plans.staging import (
    GENERATION_OF_EACH_CREATURE_SQL, HABITAT_OF_EACH_CREATURE_SQL, MOVES_WITH_ACCURACY_SQL,
    STATS_BY_NAME_SQL, view_rows)
from tallgrass.sources.lake import publish_version
from tallgrass.sources.tables import Warehouse


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def member_name_columns(wh: Warehouse) -> list[tuple[str, DataFrame, str]]:
    """The member tables with the column that names a creature (or species)."""
    return [
        ("creature_generations", wh.generations, "creature_name"),
        ("creature_habitats", wh.habitats, "creature_name"),
        ("creature_moves", wh.moves, "learned_by"),
        ("creature_base_stats", wh.base_stats, "creature_name"),
    ]


def orphan_names(wh: Warehouse) -> DataFrame:
    """Member-table names equal to no creature_info name: (source, name, n_rows).

    Each member table is counted per name first (partial aggregation), then
    anti-joined with the distinct creature names.
    """
    creature_names = wh.info.select(F.col("name").alias("name")).distinct()
    counted = _union([
        df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("name"))
        .agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(src).alias("source"), "name", "n_rows")
        for src, df, col in member_name_columns(wh)])
    return counted.join(creature_names, "name", "left_anti").select("source", "name", "n_rows")


def dirty_names(wh: Warehouse) -> DataFrame:
    """Distinct names with surrounding white space, upper case or non-ASCII characters.

    Output (source 'table.column', name, problem labels, clean form).
    """
    columns = [
        ("creature_info.name", wh.info, "name"),
        ("creature_generations.creature_name", wh.generations, "creature_name"),
        ("creature_habitats.creature_name", wh.habitats, "creature_name"),
        ("creature_moves.learned_by", wh.moves, "learned_by"),
        ("creature_moves.move_name", wh.moves, "move_name"),
        ("creature_base_stats.creature_name", wh.base_stats, "creature_name"),
    ]
    names = _union([df.select(F.lit(src).alias("source"), F.col(col).alias("name"))
                    for src, df, col in columns]).where(F.col("name").isNotNull()).distinct()
    name = F.col("name")
    dirty = has_surrounding_space(name) | has_upper_case(name) | has_non_ascii(name)
    return names.where(dirty).select("source", "name", name_problems(name).alias("problem"),
                                     clean_name(name).alias("clean"))


def entities_missing_from_views(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Creature ids absent from at least one of the name-joined views, with presence flags.

    The four views' ids are tagged and stacked, reduced to one row of flags per
    id, and joined once with the distinct ids of creature_info.
    """
    views = {"in_generations": "stg_generations", "in_habitats": "stg_habitats",
             "in_moves": "stg_moves", "in_stats": "stg_stats"}
    tagged = _union([view_rows(spark, wh, v).select(F.col("creature_id").alias("id"), F.lit(flag).alias("view"))
                     for flag, v in views.items()])
    flags = tagged.groupBy("id").agg(*(F.max(F.col("view") == flag).alias(flag) for flag in views))
    ids = wh.info.select("id").distinct()
    present = ids.join(flags, "id", "left").select(
        "id", *(F.coalesce(F.col(flag), F.lit(False)).alias(flag) for flag in views))
    all_present = reduce(lambda a, b: a & b, (F.col(flag) for flag in views))
    return present.where(~all_present)


# The schema tests run on the staging views: (view, test, tested columns).
VIEW_TESTS = (
    ("stg_generations", "not_null", ("creature_id",)),
    ("stg_habitats", "not_null", ("creature_id",)),
    ("stg_moves", "not_null", ("creature_id",)),
    ("stg_physical_stats", "not_null", ("id",)),
    ("stg_stats", "not_null", ("creature_id",)),
    ("stg_types", "not_null", ("id",)),
    ("stg_physical_stats", "unique", ("id",)),
    ("stg_moves", "unique", ("creature_id", "creature_move")),
    ("stg_stats", "unique", ("creature_id", "base_stat_name")),
)


def staging_view_tests(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Schema tests on the full staging views: (view_name, test, columns, failures, passed).

    ``not_null`` fails for each row with a null tested column; ``unique`` fails
    for each row that shares its tested values with another row.
    """
    results = []
    for view, test, cols in VIEW_TESTS:
        rows = view_rows(spark, wh, view)
        if test == "not_null":
            any_null = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in cols))
            failures = rows.agg(F.count(F.when(any_null, F.lit(1))).alias("failures"))
        else:
            groups = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            failures = groups.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                                  .alias("failures"))
        results.append(failures.select(
            F.lit(view).alias("view_name"), F.lit(test).alias("test"),
            F.lit(",".join(cols)).alias("columns"), F.col("failures").cast("bigint").alias("failures"),
            (F.col("failures") == 0).alias("passed")))
    return _union(results)


def null_accuracy_moves(moves: DataFrame) -> DataFrame:
    """Moves with rows lacking an accuracy: (move_id, move_name, n_learners, always_null)."""
    nulls = (moves.where(F.col("move_accuracy").isNull()).groupBy("move_id", "move_name")
             .agg(F.count_distinct("learned_by").alias("n_learners")))
    ever_set = moves.groupBy("move_id").agg(F.max(F.col("move_accuracy").isNotNull()).alias("has_value"))
    return nulls.join(ever_set, "move_id").select(
        "move_id", "move_name", "n_learners", (~F.col("has_value")).alias("always_null"))


def move_name_collisions(moves: DataFrame) -> DataFrame:
    """Move names used by two or more move ids, with the ascending ids."""
    pairs = moves.select("move_name", "move_id").distinct()
    return (pairs.groupBy("move_name").agg(F.array_sort(F.collect_list("move_id")).alias("move_ids"))
            .where(F.size("move_ids") >= 2))


def entities_without_moves(wh: Warehouse) -> DataFrame:
    """Distinct (id, name) of creatures whose name equals no learned_by."""
    learners = wh.moves.select(F.col("learned_by").alias("name")).distinct()
    return wh.info.select("id", "name").distinct().join(learners, "name", "left_anti").select("id", "name")


# The column that identifies a creature in each warehouse table, for load reconciliation.
_ID_COLUMNS = {
    "creature_info": "id",
    "creature_base_stats": "id",
    "creature_moves": "learned_by",
    "creature_generations": "creature_name",
    "creature_habitats": "creature_name",
}


def load_row_counts(wh: Warehouse) -> DataFrame:
    """Per table and load: rows appended, distinct rows among them, creatures covered.

    Each table is shuffled once, by load and creature. Its distinct rows (nulls equal)
    and then its creatures are counted within the same tasks.
    """
    parts = []
    for table, df in wh.by_name().items():
        creature = _ID_COLUMNS[table]
        distinct_rows = df.repartition("loaded_at", creature).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        creatures = distinct_rows.groupBy("loaded_at", creature).agg(
            F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_distinct"))
        parts.append(creatures.groupBy("loaded_at").agg(
            F.sum("_copies").alias("n_rows"), F.sum("_distinct").alias("n_distinct"), F.count(creature).alias("n_ids"))
            .select(F.lit(table).alias("table_name"), "loaded_at",
                    F.col("n_rows").cast("bigint").alias("n_rows"), "n_distinct", "n_ids"))
    return _union(parts)


# Rows of a table that one task compares with each other.
ROWS_A_TASK = 500_000


def compact_repeated_loads(spark: SparkSession, database: str, versions_root: str) -> DataFrame:
    """Replace each warehouse table of ``database`` by its distinct rows.

    Rows equal in every column (loaded_at included, nulls equal) are kept once;
    the schema is kept. The rows go to a new version under ``versions_root`` that
    the table is then pointed to, so readers see the old table or the new one.
    Returns (table_name, n_rows before, n_distinct after), counted from the tables.
    """
    report = []
    for name, df in Warehouse.from_database(spark, database).by_name().items():
        # A plain count of a Parquet table comes from its file footers. The rewrite
        # takes as many tasks as keep the rows that one holds in memory bounded.
        n_rows, table = df.count(), f"{database}.{name}"
        spread = df.repartition(-(-n_rows // ROWS_A_TASK) or 1, *df.columns)
        publish_version(spark, spread.distinct(), table, f"{versions_root.rstrip('/')}/{name}")
        report.append((name, n_rows, spark.table(table).count()))
    return spark.createDataFrame(report, "table_name string, n_rows bigint, n_distinct bigint")


def source_freshness(wh: Warehouse, as_of=None, max_age_hours: float = 6.0) -> DataFrame:
    """Whether each warehouse table was loaded within ``max_age_hours`` of ``as_of``.

    ``as_of`` is a timestamp (default: now). A table without rows is stale.
    """
    as_of_col = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    parts = [df.agg(F.max("loaded_at").alias("last_loaded_at")).select(
        F.lit(t).alias("table_name"), "last_loaded_at") for t, df in wh.by_name().items()]
    age = (F.unix_micros(as_of_col) - F.unix_micros(F.col("last_loaded_at"))) / F.lit(3.6e9)
    return _union(parts).select(
        "table_name", "last_loaded_at", age.alias("age_hours"),
        F.coalesce(age > F.lit(max_age_hours), F.lit(True)).alias("stale"))


# Reference SQL (DuckDB) for the reports above; tests compare the Spark plans with it.

ORPHAN_NAMES_SQL = """
WITH m AS (
  SELECT 'creature_generations' AS source, creature_name AS name FROM creature_generations
  UNION ALL SELECT 'creature_habitats', creature_name FROM creature_habitats
  UNION ALL SELECT 'creature_moves', learned_by FROM creature_moves
  UNION ALL SELECT 'creature_base_stats', creature_name FROM creature_base_stats
)
SELECT source, name, count(*) AS n_rows FROM m
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM creature_info)
GROUP BY source, name
"""

DIRTY_NAMES_SQL = """
WITH n AS (
  SELECT DISTINCT 'creature_info.name' AS source, name FROM creature_info
  UNION SELECT 'creature_generations.creature_name', creature_name FROM creature_generations
  UNION SELECT 'creature_habitats.creature_name', creature_name FROM creature_habitats
  UNION SELECT 'creature_moves.learned_by', learned_by FROM creature_moves
  UNION SELECT 'creature_moves.move_name', move_name FROM creature_moves
  UNION SELECT 'creature_base_stats.creature_name', creature_name FROM creature_base_stats
), f AS (
  SELECT source, name,
    regexp_matches(name, '^\\s|\\s$') AS sp,
    name <> lower(name) AS up,
    regexp_matches(name, '[^\\x00-\\x7F]') AS na
  FROM n WHERE name IS NOT NULL
)
SELECT source, name,
  concat_ws(',', CASE WHEN sp THEN 'space' END, CASE WHEN up THEN 'case' END,
            CASE WHEN na THEN 'non_ascii' END) AS problem,
  lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS clean
FROM f WHERE sp OR up OR na
"""

MOVES_WITHOUT_ACCURACY_SQL = """
SELECT n.move_id, n.move_name, count(DISTINCT n.learned_by) AS n_learners,
  NOT EXISTS (SELECT 1 FROM creature_moves m WHERE m.move_id = n.move_id AND m.move_accuracy IS NOT NULL)
    AS always_null
FROM creature_moves n WHERE n.move_accuracy IS NULL
GROUP BY n.move_id, n.move_name
"""

SHARED_MOVE_NAMES_SQL = """
SELECT move_name, list_sort(list(DISTINCT move_id)) AS move_ids FROM creature_moves
GROUP BY move_name HAVING count(DISTINCT move_id) >= 2
"""

CREATURES_WITHOUT_MOVES_SQL = """
SELECT DISTINCT id, name FROM creature_info
WHERE name NOT IN (SELECT learned_by FROM creature_moves)
"""

ROWS_PER_LOAD_SQL = """
SELECT 'creature_info' AS table_name, loaded_at, count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_info d WHERE d.loaded_at = t.loaded_at)) AS n_distinct,
  count(DISTINCT id) AS n_ids
FROM creature_info t GROUP BY loaded_at
UNION ALL
SELECT 'creature_base_stats', loaded_at, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_base_stats d WHERE d.loaded_at = t.loaded_at)),
  count(DISTINCT id)
FROM creature_base_stats t GROUP BY loaded_at
UNION ALL
SELECT 'creature_moves', loaded_at, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_moves d WHERE d.loaded_at = t.loaded_at)),
  count(DISTINCT learned_by)
FROM creature_moves t GROUP BY loaded_at
UNION ALL
SELECT 'creature_generations', loaded_at, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_generations d WHERE d.loaded_at = t.loaded_at)),
  count(DISTINCT creature_name)
FROM creature_generations t GROUP BY loaded_at
UNION ALL
SELECT 'creature_habitats', loaded_at, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_habitats d WHERE d.loaded_at = t.loaded_at)),
  count(DISTINCT creature_name)
FROM creature_habitats t GROUP BY loaded_at
"""

REPEATED_ROWS_SQL = """
SELECT 'creature_info' AS table_name, (SELECT count(*) FROM creature_info) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_info)) AS n_distinct
UNION ALL SELECT 'creature_generations', (SELECT count(*) FROM creature_generations),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_generations))
UNION ALL SELECT 'creature_moves', (SELECT count(*) FROM creature_moves),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_moves))
UNION ALL SELECT 'creature_habitats', (SELECT count(*) FROM creature_habitats),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_habitats))
UNION ALL SELECT 'creature_base_stats', (SELECT count(*) FROM creature_base_stats),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM creature_base_stats))
"""


def crawl_retry_outcomes(responses: DataFrame) -> DataFrame:
    """How retries fared, per resource and kind of the fetch log.

    Per URL the first fetch (least ``fetched_at``) and the current fetch
    (greatest) are taken; copies count once. Output: (resource, kind, n_urls,
    n_first_failed, n_retried, n_recovered, n_failing): URLs whose first fetch
    did not return 200, URLs fetched more than once, URLs whose first fetch
    failed but whose current fetch succeeded, and URLs whose current fetch
    still fails.
    """
    fetches = responses.select("url", "fetched_at", "resource", "kind", "status").distinct()
    per_url = fetches.groupBy("url").agg(
        F.min(F.struct("fetched_at", "status")).alias("first"),
        F.max(F.struct("fetched_at", "resource", "kind", "status")).alias("last"),
        F.count(F.lit(1)).alias("n"))
    first_failed = F.col("first.status") != 200
    last_ok = F.col("last.status") == 200
    return per_url.groupBy(F.col("last.resource").alias("resource"), F.col("last.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.count(F.when(first_failed, 1)).alias("n_first_failed"),
        F.count(F.when(F.col("n") > 1, 1)).alias("n_retried"),
        F.count(F.when(first_failed & last_ok, 1)).alias("n_recovered"),
        F.count(F.when(~last_ok, 1)).alias("n_failing"))


def load_run_reconciliation(manifest: DataFrame, wh: Warehouse) -> DataFrame:
    """Each load request of the manifest with the warehouse load it produced.

    A load of a table (its rows with one ``loaded_at``) belongs to the latest
    request for that table made at or before it. Per manifest row: run_id,
    path, table_name, requested_at, loaded_at (the earliest load it produced,
    null if none) and n_rows (rows of the loads it produced, 0 if none). A
    request repeated before its first load finished thus shows no rows.

    The as-of match runs over one row per load and per request, ordered
    within each table.
    """
    requests = manifest.select("run_id", "path", "requested_at",
                               table_name_from_path("path").alias("table_name"))
    loads = _union([df.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("n_rows"))
                    .select(F.lit(t).alias("table_name"), F.col("loaded_at").alias("at"), "n_rows",
                            F.lit(None).cast("string").alias("path"),
                            F.lit(None).cast("timestamp").alias("requested_at"), F.lit(1).alias("is_load"))
                    for t, df in wh.by_name().items()])
    marks = requests.select("table_name", F.col("requested_at").alias("at"), F.lit(None).cast("bigint").alias("n_rows"),
                            "path", "requested_at", F.lit(0).alias("is_load"))
    timeline = Window.partitionBy("table_name").orderBy("at", "is_load", "path").rowsBetween(
        Window.unboundedPreceding, 0)
    request = F.when(F.col("is_load") == 0, F.struct("requested_at", "path"))
    owner = F.last(request, ignorenulls=True).over(timeline)
    matched = (marks.unionByName(loads).select("*", F.when(F.col("is_load") == 1, owner).alias("owner"))
               .where((F.col("is_load") == 1) & F.col("owner").isNotNull())
               .groupBy("table_name", F.col("owner.requested_at").alias("requested_at"), F.col("owner.path").alias("path"))
               .agg(F.min("at").alias("loaded_at"), F.sum("n_rows").alias("n_rows")))
    return requests.join(matched, ["table_name", "requested_at", "path"], "left").select(
        "run_id", "path", "table_name", "requested_at", "loaded_at",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


CRAWL_RETRY_OUTCOMES_SQL = """
WITH f AS (SELECT DISTINCT url, fetched_at, resource, kind, status FROM api_responses),
u AS (
  SELECT url, arg_min(status, fetched_at) AS first_status, arg_max(status, fetched_at) AS last_status,
         arg_max(resource, fetched_at) AS resource, arg_max(kind, fetched_at) AS kind, count(*) AS n
  FROM f GROUP BY url
)
SELECT resource, kind, count(*) AS n_urls,
  count(*) FILTER (WHERE first_status <> 200) AS n_first_failed,
  count(*) FILTER (WHERE n > 1) AS n_retried,
  count(*) FILTER (WHERE first_status <> 200 AND last_status = 200) AS n_recovered,
  count(*) FILTER (WHERE last_status <> 200) AS n_failing
FROM u GROUP BY resource, kind
"""

LOAD_RUN_RECONCILIATION_SQL = """
WITH req AS (
  SELECT run_id, path, requested_at, split_part(split_part(rtrim(path, '/'), '/', -1), '.', 1) AS table_name
  FROM load_manifest
), loads AS (
  SELECT 'creature_info' AS table_name, loaded_at, count(*) AS n FROM creature_info GROUP BY loaded_at
  UNION ALL SELECT 'creature_generations', loaded_at, count(*) FROM creature_generations GROUP BY loaded_at
  UNION ALL SELECT 'creature_moves', loaded_at, count(*) FROM creature_moves GROUP BY loaded_at
  UNION ALL SELECT 'creature_habitats', loaded_at, count(*) FROM creature_habitats GROUP BY loaded_at
  UNION ALL SELECT 'creature_base_stats', loaded_at, count(*) FROM creature_base_stats GROUP BY loaded_at
), owned AS (
  SELECT l.table_name, l.loaded_at, l.n, r.requested_at, r.path
  FROM loads l ASOF JOIN req r ON l.table_name = r.table_name AND l.loaded_at >= r.requested_at
), per_request AS (
  SELECT table_name, requested_at, path, min(loaded_at) AS loaded_at, sum(n) AS n_rows FROM owned
  GROUP BY 1, 2, 3
)
SELECT q.run_id, q.path, q.table_name, q.requested_at, p.loaded_at, coalesce(p.n_rows, 0) AS n_rows
FROM req q LEFT JOIN per_request p
  ON p.table_name = q.table_name AND p.requested_at = q.requested_at AND p.path = q.path
"""


VIEW_PRESENCE_SQL = f"""
WITH ids AS (SELECT DISTINCT id FROM creature_info),
f AS (
  SELECT ids.id,
    ids.id IN (SELECT creature_id FROM ({GENERATION_OF_EACH_CREATURE_SQL})) AS in_generations,
    ids.id IN (SELECT creature_id FROM ({HABITAT_OF_EACH_CREATURE_SQL})) AS in_habitats,
    ids.id IN (SELECT creature_id FROM ({MOVES_WITH_ACCURACY_SQL})) AS in_moves,
    ids.id IN (SELECT creature_id FROM ({STATS_BY_NAME_SQL})) AS in_stats
  FROM ids
)
SELECT * FROM f WHERE NOT (in_generations AND in_habitats AND in_moves AND in_stats)
"""


def stale_documents(current: DataFrame, max_age_hours: float = 24.0, as_of=None) -> DataFrame:
    """Detail URLs whose current fetch is more than ``max_age_hours`` old, for partial recrawls.

    Age is measured to ``as_of`` (default: the latest fetch in the log, so a
    rerun over the same log gives the same list). Output: (url, resource,
    status, fetched_at, age_hours).
    """
    details = current.where(F.col("kind") == "detail")
    reference = current.select(F.max("fetched_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    age = (F.unix_micros(reference) - F.unix_micros(F.col("fetched_at"))) / F.lit(3.6e9)
    return (details.select("url", "resource", "status", "fetched_at", age.alias("age_hours"))
            .where(F.col("age_hours") > F.lit(max_age_hours)))


STALE_DOCUMENTS_SQL = """
WITH f AS (SELECT DISTINCT url, fetched_at, resource, kind, status FROM api_responses),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn FROM f)
  WHERE rn = 1
), ref AS (SELECT max(fetched_at) AS t FROM cur)
SELECT url, resource, status, fetched_at, (epoch_us(ref.t) - epoch_us(fetched_at)) / 3.6e9 AS age_hours
FROM cur, ref
WHERE kind = 'detail' AND (epoch_us(ref.t) - epoch_us(fetched_at)) / 3.6e9 > 24
"""
