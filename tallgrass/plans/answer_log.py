"""Dashboard answers kept current as loads arrive, with a log of every answer that a load changed.

Warehouse tables only grow, and the answers depend on distinct rows alone. So all that has
to be remembered of past loads is when each distinct row was first sent. An answer row then
has a value from one load to another:

- a count rises with the first load at which a member has all rows that support it;
- a creature is tallest from the load that sent its height until one sends a greater.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallgrass.sources.lake import committed_versions, read_dataset, write_version
from tallgrass.sources.tables import Warehouse

ANSWER = ("question", "label", "creature_id")


def supporting_rows(wh: Warehouse) -> dict[str, DataFrame]:
    """The distinct rows that answers depend on, with the first load that sent them as ``since``."""
    moves = wh.moves.where("move_accuracy IS NOT NULL").select(F.col("learned_by").alias("name"), F.col("move_name").alias("member"), "loaded_at")
    parts = {
        "creatures": wh.info.select("id", "name", "height", "weight", "types", "loaded_at"),
        "generation": wh.generations.select(F.col("creature_name").alias("name"), F.col("generation_name").alias("label"), "loaded_at"),
        "habitat": wh.habitats.select(F.col("creature_name").alias("name"), F.col("habitat").alias("label"), "loaded_at"),
        "moves": moves,
    }
    return {name: _first(rows.withColumnRenamed("loaded_at", "since")) for name, rows in parts.items()}


def _first(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*[c for c in rows.columns if c != "since"]).agg(F.min("since").alias("since"))


def _counts(seen: dict[str, DataFrame]) -> DataFrame:
    """Spans of the four counting answers."""
    ids = _first(seen["creatures"].select("id", "name", "since"))
    no_id, both = F.lit(None).cast("bigint").alias("creature_id"), F.greatest("since", "known").alias("since")
    named = ids.withColumnRenamed("since", "known")
    members = [seen[q].join(named, "name").select(F.lit(q).alias("question"), "label", no_id, F.col("id").cast("string").alias("member"), both)
               for q in ("generation", "habitat")]
    members.append(seen["moves"].join(named, "name").select(
        F.lit("moves").alias("question"), F.col("name").alias("label"), F.col("id").alias("creature_id"), "member", both))
    members.append(seen["creatures"].select(F.lit("type").alias("question"), F.col("types").alias("label"), no_id, F.col("id").cast("string").alias("member"), "since"))
    rises = _first(reduce(DataFrame.unionByName, members)).groupBy(*ANSWER, "since").agg(F.count("member").alias("n"))
    loads = Window.partitionBy(*ANSWER).orderBy("since")  # at most one row for each load
    return rises.select(*ANSWER, F.sum("n").over(loads).alias("value"), F.col("since").alias("valid_from"), F.lead("since").over(loads).alias("valid_to"))


def _greatest(creatures: DataFrame, question: str, column: str) -> DataFrame:
    """Spans of the creatures with the greatest value of ``column``, ties included."""
    # One row for each load is left before rows are ordered.
    loads = Window.orderBy("since")
    records = creatures.groupBy("since").agg(F.max(column).alias("value")).withColumn(
        "before", F.max("value").over(loads.rowsBetween(Window.unboundedPreceding, -1))).where("before IS NULL OR value > before").select(
        "value", F.lead("since").over(loads).alias("valid_to"))
    versions = _first(creatures.select("id", "name", F.col(column).alias("value"), "since"))
    return versions.join(records, "value").where("valid_to IS NULL OR since < valid_to").select(
        F.lit(question).alias("question"), F.col("name").alias("label"), F.col("id").alias("creature_id"), "value", F.col("since").alias("valid_from"), "valid_to")


def answer_spans(seen: dict[str, DataFrame]) -> DataFrame:
    """(question, label, creature_id, value, valid_from, valid_to) of all answers; ``valid_to`` is null for current ones."""
    return _counts(seen).unionByName(_greatest(seen["creatures"], "tallest", "height")).unionByName(_greatest(seen["creatures"], "heaviest", "weight"))


def answer_changes(spans: DataFrame) -> DataFrame:
    """The log: one row for each load and answer that it added, removed or changed."""
    none = F.lit(None).cast("bigint")
    begun = spans.select(F.col("valid_from").alias("loaded_at"), *ANSWER, none.alias("old_value"), "value")
    ended = spans.where("valid_to IS NOT NULL").select(F.col("valid_to").alias("loaded_at"), *ANSWER, F.col("value").alias("old_value"), none.alias("value"))
    return begun.unionByName(ended).groupBy("loaded_at", *ANSWER).agg(F.max("old_value").alias("old_value"), F.max("value").alias("value"))


def current_answers(spark: SparkSession, root: str) -> DataFrame:
    """The answers stored at ``root`` as they stand: (question, label, creature_id, value)."""
    return read_dataset(spark, f"{root}/answers").where("valid_to IS NULL").select(*ANSWER, "value")


def track_dashboard_answers(spark: SparkSession, appended: Warehouse, root: str) -> DataFrame:
    """Take the ``appended`` rows, of one load or several, into the answers at ``root``; returns the whole log.

    Earlier loads are not read again, only the distinct rows that they left at ``root``.
    Taking in the same rows twice changes nothing, so a run that stopped can be repeated.
    """
    root, seen = root.rstrip("/"), {}
    for name, rows in supporting_rows(appended).items():
        path = f"{root}/{name}"
        if committed_versions(spark, path):
            rows = _first(read_dataset(spark, path).unionByName(rows))
        write_version(rows, path)
        seen[name] = read_dataset(spark, path)
    write_version(answer_spans(seen), f"{root}/answers")
    return answer_changes(read_dataset(spark, f"{root}/answers"))


# Reference SQL (DuckDB): all answers at every load from the rows sent until then, and what differs from the load before.

CHANGED_ANSWERS_SQL = """
WITH loads AS (
  SELECT DISTINCT loaded_at AS t FROM (
    SELECT loaded_at FROM creature_info UNION ALL SELECT loaded_at FROM creature_generations UNION ALL SELECT loaded_at FROM creature_moves
    UNION ALL SELECT loaded_at FROM creature_habitats UNION ALL SELECT loaded_at FROM creature_base_stats)
), info AS (SELECT t, i.* FROM loads JOIN creature_info i ON loaded_at <= t
), keys AS (SELECT DISTINCT t, id, name FROM info
), answers AS (
  SELECT t, 'generation' AS question, generation_name AS label, NULL::BIGINT AS creature_id, count(DISTINCT id) AS value
  FROM creature_generations g JOIN keys ON name = creature_name AND loaded_at <= t GROUP BY ALL
  UNION ALL SELECT t, 'habitat', habitat, NULL, count(DISTINCT id) FROM creature_habitats JOIN keys ON name = creature_name AND loaded_at <= t GROUP BY ALL
  UNION ALL SELECT t, 'type', types, NULL, count(DISTINCT id) FROM info GROUP BY ALL
  UNION ALL SELECT t, 'moves', name, id, count(DISTINCT move_name) FROM creature_moves JOIN keys ON name = learned_by AND loaded_at <= t
  WHERE move_accuracy IS NOT NULL GROUP BY ALL
  UNION ALL SELECT DISTINCT t, 'tallest', name, id, height FROM (SELECT *, max(height) OVER (PARTITION BY t) AS most FROM info) WHERE height = most
  UNION ALL SELECT DISTINCT t, 'heaviest', name, id, weight FROM (SELECT *, max(weight) OVER (PARTITION BY t) AS most FROM info) WHERE weight = most
), each_load AS (
  SELECT loads.t, question, label, creature_id, max(value) FILTER (answers.t = loads.t) AS value FROM loads CROSS JOIN answers GROUP BY ALL
), compared AS (
  SELECT *, lag(value) OVER (PARTITION BY question, label, creature_id ORDER BY t) AS old_value FROM each_load
)
SELECT t AS loaded_at, question, label, creature_id, old_value, value FROM compared WHERE value IS DISTINCT FROM old_value
"""
