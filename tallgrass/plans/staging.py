"""The six staging views over the warehouse tables.

Each view is defined once, as a SQL SELECT over the table placeholders
``{info}``, ``{generations}``, ``{moves}``, ``{habitats}`` and ``{base_stats}``.
The same text is run over DataFrames (``spark.sql`` with DataFrame arguments)
and published as catalog views that are evaluated when read, so a view reflects
later appends without being republished.

Every view is a set: repeated rows and repeated loads change nothing. The
member tables join to ``creature_info`` by exact name. Both sides are reduced to
distinct rows before the join (Catalyst does not push DISTINCT below a join):
the key side to distinct (id, name), the member side to its distinct projected
columns. This shrinks the join input by the number of loads, and partial
aggregation collapses groups of copied rows before any shuffle. With both sides
distinct, the join output is already distinct, so no final DISTINCT is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallgrass.sources.lake import write_version
from tallgrass.sources.tables import Warehouse

# Distinct (id, name) of creature_info: the join keys of the member tables.
_KEYS = "(SELECT DISTINCT id, name FROM {info})"

GENERATIONS_SQL = f"""
SELECT i.id AS creature_id, g.generation_name AS creature_generation,
       g.creature_name AS creature_name
FROM (SELECT DISTINCT generation_name, creature_name FROM {{generations}}) g
JOIN {_KEYS} i ON g.creature_name = i.name
"""

HABITATS_SQL = f"""
SELECT i.id AS creature_id, h.habitat AS creature_habitat, h.creature_name AS creature_name
FROM (SELECT DISTINCT habitat, creature_name FROM {{habitats}}) h
JOIN {_KEYS} i ON h.creature_name = i.name
"""

MOVES_SQL = f"""
SELECT i.id AS creature_id, m.learned_by AS creature_name, m.move_name AS creature_move,
       m.move_accuracy AS move_accuracy
FROM (SELECT DISTINCT learned_by, move_name, move_accuracy FROM {{moves}}
      WHERE move_accuracy IS NOT NULL) m
JOIN {_KEYS} i ON m.learned_by = i.name
"""

PHYSICAL_STATS_SQL = """
SELECT DISTINCT id, name AS creature_name, height AS creature_height, weight AS creature_weight
FROM {info}
"""

# The id column of creature_base_stats is ignored: the id comes from creature_info by name.
STATS_SQL = f"""
SELECT i.id AS creature_id, s.creature_name AS creature_name, s.base_stat_name AS base_stat_name,
       s.base_stat AS base_stat_value
FROM (SELECT DISTINCT creature_name, base_stat_name, base_stat FROM {{base_stats}}) s
JOIN {_KEYS} i ON s.creature_name = i.name
"""

TYPES_SQL = """
SELECT DISTINCT id, name AS creature_name, types AS creature_types
FROM {info}
"""


class View:
    """A staging view: its SQL body, the tables it reads and its sort order."""

    def __init__(self, name: str, sql: str, reads: tuple[str, ...], order: tuple[str, ...]):
        self.name = name
        self.sql = sql
        self.reads = reads
        self.order = order

    def ordered_sql(self, limit: int | None) -> str:
        """The view in its order, optionally cut to its first ``limit`` rows.

        Ties on the leading sort key are broken by the remaining output columns,
        ascending with nulls first, so a preview is determined and is a prefix
        of the full sorted view.
        """
        sql = f"SELECT * FROM ({self.sql}) v ORDER BY {', '.join(self.order)}"
        if limit is not None:
            sql += f" LIMIT {int(limit)}"
        return sql


VIEWS: dict[str, View] = {v.name: v for v in (
    View("stg_generations", GENERATIONS_SQL, ("generations", "info"),
         ("creature_id", "creature_generation", "creature_name")),
    View("stg_habitats", HABITATS_SQL, ("habitats", "info"),
         ("creature_id", "creature_habitat", "creature_name")),
    View("stg_moves", MOVES_SQL, ("moves", "info"),
         ("creature_id", "move_accuracy", "creature_name", "creature_move")),
    View("stg_physical_stats", PHYSICAL_STATS_SQL, ("info",),
         ("id", "creature_name", "creature_height", "creature_weight")),
    View("stg_stats", STATS_SQL, ("base_stats", "info"),
         ("creature_id", "creature_name", "base_stat_name", "base_stat_value")),
    View("stg_types", TYPES_SQL, ("info",),
         ("id", "creature_name", "creature_types")),
)}


def _frames(wh: Warehouse, view: View) -> dict[str, DataFrame]:
    tables = {"info": wh.info, "generations": wh.generations, "moves": wh.moves,
              "habitats": wh.habitats, "base_stats": wh.base_stats}
    return {k: tables[k] for k in view.reads}


def view_rows(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """The rows of a staging view, unordered: the input of every downstream question."""
    view = VIEWS[name]
    return spark.sql(view.sql, **_frames(wh, view))


def staging_view(spark: SparkSession, wh: Warehouse, name: str, limit: int | None = None) -> DataFrame:
    """A staging view in its order, in full (``limit=None``) or as a preview."""
    view = VIEWS[name]
    return spark.sql(view.ordered_sql(limit), **_frames(wh, view))


def stg_generations(spark, wh, limit=None):
    """Generation of each creature, matched through the species names of generation pages."""
    return staging_view(spark, wh, "stg_generations", limit)


def stg_habitats(spark, wh, limit=None):
    """Habitat of each creature, matched through the species names of habitat pages."""
    return staging_view(spark, wh, "stg_habitats", limit)


def stg_moves(spark, wh, limit=None):
    """Each creature's moves that have an accuracy, one row per creature, move and accuracy."""
    return staging_view(spark, wh, "stg_moves", limit)


def stg_physical_stats(spark, wh, limit=None):
    """Height and weight of each creature version, undoing the one-row-per-type layout."""
    return staging_view(spark, wh, "stg_physical_stats", limit)


def stg_stats(spark, wh, limit=None):
    """Base stats in long form, with the creature id taken from creature_info by name."""
    return staging_view(spark, wh, "stg_stats", limit)


def stg_types(spark, wh, limit=None):
    """One row per creature and type; a creature with no type keeps a null type."""
    return staging_view(spark, wh, "stg_types", limit)


def preview_stg_moves(spark: SparkSession, wh: Warehouse, limit: int = 100) -> DataFrame:
    """The first ``limit`` rows of stg_moves in view order, numbered by ``rank``.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its best
    ``limit`` rows, so no full sort happens. The row number is then assigned
    over at most ``limit`` rows.
    """
    view = VIEWS["stg_moves"]
    top = staging_view(spark, wh, "stg_moves", limit)
    order = [F.col(c).asc_nulls_first() for c in view.order]
    # The window has no partition key, but it only ever sees the ``limit`` rows of the top-k.
    numbered = top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *view.order)
    return numbered.select("rank", "creature_id", "creature_name", "creature_move", "move_accuracy")


def publish_views(spark: SparkSession, database: str, limit: int | None = None,
                  view_database: str | None = None, temporary: bool = False,
                  report: bool = True) -> DataFrame | None:
    """Publish the six views over the warehouse tables of ``database``.

    Views are stored as SQL text and evaluated when read, so rows appended to
    the tables later show up without republishing. With ``temporary=True`` they
    are session views (for tables that are themselves temporary). Returns
    (view_name, n_rows), the row count of each view read right after publishing,
    or None with ``report=False`` (no view is evaluated then).
    """
    target = view_database or database
    tables = {"info": f"{database}.creature_info",
              "generations": f"{database}.creature_generations",
              "moves": f"{database}.creature_moves",
              "habitats": f"{database}.creature_habitats",
              "base_stats": f"{database}.creature_base_stats"}
    counts = []
    for name, view in VIEWS.items():
        body = view.ordered_sql(limit).format(**tables)
        if temporary:
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {body}")
            qualified = name
        else:
            spark.sql(f"CREATE OR REPLACE VIEW {target}.{name} AS {body}")
            qualified = f"{target}.{name}"
        if report:
            # Counted right away: the report describes the views as published.
            counts.append((name, spark.table(qualified).count()))
    if not report:
        return None
    return spark.createDataFrame(counts, "view_name string, n_rows bigint")


def materialize_views(spark: SparkSession, wh: Warehouse, target_folder: str) -> DataFrame:
    """Store the six full views as Parquet tables under ``target_folder``.

    Each run writes a new version of ``<target_folder>/<view>``, which replaces
    the previous run's for readers (:func:`tallgrass.sources.lake.read_dataset`).
    Returns (table_name, n_rows), counted from the written tables.
    """
    counts = []
    for name in VIEWS:
        folder = write_version(view_rows(spark, wh, name), f"{target_folder.rstrip('/')}/{name}")
        counts.append((name, spark.read.parquet(folder).count()))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


# Reference SQL (DuckDB) for the views, written join-then-distinct as the plain
# reading of each view; tests compare it with the rewritten Spark plans.

GENERATION_OF_EACH_CREATURE_SQL = """
SELECT DISTINCT i.id AS creature_id, g.generation_name AS creature_generation, g.creature_name
FROM creature_generations g JOIN creature_info i ON g.creature_name = i.name
"""

HABITAT_OF_EACH_CREATURE_SQL = """
SELECT DISTINCT i.id AS creature_id, h.habitat AS creature_habitat, h.creature_name
FROM creature_habitats h JOIN creature_info i ON h.creature_name = i.name
"""

MOVES_WITH_ACCURACY_SQL = """
SELECT DISTINCT i.id AS creature_id, m.learned_by AS creature_name, m.move_name AS creature_move,
       m.move_accuracy
FROM creature_moves m JOIN creature_info i ON m.learned_by = i.name
WHERE m.move_accuracy IS NOT NULL
"""

PHYSICAL_VERSIONS_SQL = """
SELECT DISTINCT id, name AS creature_name, height AS creature_height, weight AS creature_weight
FROM creature_info
"""

STATS_BY_NAME_SQL = """
SELECT DISTINCT i.id AS creature_id, s.creature_name, s.base_stat_name, s.base_stat AS base_stat_value
FROM creature_base_stats s JOIN creature_info i ON s.creature_name = i.name
"""

TYPES_OF_EACH_CREATURE_SQL = """
SELECT DISTINCT id, name AS creature_name, types AS creature_types FROM creature_info
"""

FIRST_100_MOVES_SQL = f"""
SELECT row_number() OVER (ORDER BY creature_id NULLS FIRST, move_accuracy NULLS FIRST,
                          creature_name NULLS FIRST, creature_move NULLS FIRST)::INTEGER AS rank,
       creature_id, creature_name, creature_move, move_accuracy
FROM ({MOVES_WITH_ACCURACY_SQL}) v
ORDER BY rank LIMIT 100
"""

_VIEW_READINGS = (
    ("stg_generations", GENERATION_OF_EACH_CREATURE_SQL),
    ("stg_habitats", HABITAT_OF_EACH_CREATURE_SQL),
    ("stg_moves", MOVES_WITH_ACCURACY_SQL),
    ("stg_physical_stats", PHYSICAL_VERSIONS_SQL),
    ("stg_stats", STATS_BY_NAME_SQL),
    ("stg_types", TYPES_OF_EACH_CREATURE_SQL),
)

VIEW_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS n_rows FROM ({sql})" for name, sql in _VIEW_READINGS)

STAGING_TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({sql})" for name, sql in _VIEW_READINGS)
