"""The warehouse without its repetition: each distinct row once for every unbroken run of loads that sent it.

Loads append the whole catalog again, most of it unchanged. A history table holds a
version of each fact (a distinct row, load time aside) for each run of consecutive
loads: ``valid_from`` is the run's first load and ``valid_to`` the first load after it,
null while the fact is still sent. Any past load can be restored from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallgrass.sources.lake import read_dataset, write_version
from tallgrass.sources.tables import Warehouse

VALIDITY = ("valid_from", "valid_to")


def history_of(table: DataFrame) -> DataFrame:
    """The versions of all facts of a warehouse table, in one aggregation by fact.

    Loads are stored apart, so a task seldom reads a fact twice: rows are shuffled as they
    are, and what a fact's loads take is one bit each. Their number is what a cluster keeps
    up with: thousands, not millions.
    """
    facts = [c for c in table.columns if c != "loaded_at"]
    loads = [row.loaded_at for row in table.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    times = F.lit(loads or None).cast("array<timestamp>")
    nth = F.array_position(times, F.col("loaded_at")).cast("int") - 1
    rows = table.select(*facts, nth.alias("nth")).repartition(*facts)
    bits = F.expr("shiftleft(1L, nth % 64)")
    words = [F.bit_or(F.when(F.floor(F.col("nth") / 64) == word, bits)).alias(f"loads_{word}") for word in range(-(-len(loads) // 64) or 1)]
    sent = rows.groupBy(*facts).agg(*words).select(*facts, F.array(*(f"loads_{word}" for word in range(len(words)))).alias("loads"))

    def sends(n):
        return F.coalesce(F.getbit(F.get("loads", F.floor(n / 64).cast("int")), n % 64) == 1, F.lit(False))

    numbers = F.lit(list(range(len(loads))) or None).cast("array<int>")
    first = F.filter(numbers, lambda n: sends(n) & ~((n > 0) & sends(n - 1)))
    last = F.filter(numbers, lambda n: sends(n) & ~sends(n + 1))
    runs = sent.select(*facts, F.inline(F.arrays_zip(first.alias("first"), last.alias("last"))))
    return runs.select(*facts, F.get(times, F.col("first")).alias("valid_from"), F.get(times, F.col("last") + 1).alias("valid_to"))


def facts_at(history: DataFrame, loaded_at) -> DataFrame:
    """One past load, restored as its distinct rows."""
    at = F.lit(loaded_at).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop(*VALIDITY)


def with_load(history: DataFrame, rows: DataFrame, loaded_at) -> DataFrame:
    """``history`` after one more load, later than all others, of ``rows`` (without a load time).

    Only versions still open are compared with the new rows; no earlier load is read. An
    empty load closes all versions.
    """
    facts = [c for c in history.columns if c not in VALIDITY]
    at = F.lit(loaded_at).cast("timestamp")
    still = history.where("valid_to IS NULL").select(*facts, "valid_from").unionByName(
        rows.select(*facts, F.lit(None).cast("timestamp").alias("valid_from"))).groupBy(*facts).agg(
        F.max("valid_from").alias("valid_from"), F.bool_or(F.col("valid_from").isNull()).alias("sent"))
    now = still.select(*facts, F.coalesce("valid_from", at).alias("valid_from"), F.when(~F.col("sent"), at).alias("valid_to"))
    return history.where("valid_to IS NOT NULL").unionByName(now)


def store_load_history(spark: SparkSession, wh: Warehouse, root: str) -> DataFrame:
    """Write a history of every warehouse table under ``root``; returns its size at every load.

    One row per table and load: ``n_facts`` in it, and versions that it opened and closed.
    """
    reports = []
    for name, table in wh.by_name().items():
        path = history_path(root, name)
        write_version(history_of(table), path)
        history = read_dataset(spark, path)
        changes = history.groupBy(F.col("valid_from").alias("loaded_at")).agg(F.count("*").alias("n_opened"), F.lit(0).alias("n_closed")).unionByName(
            history.where("valid_to IS NOT NULL").groupBy(F.col("valid_to").alias("loaded_at")).agg(F.lit(0).alias("n_opened"), F.count("*").alias("n_closed")))
        loads = table.select("loaded_at", F.lit(0).alias("n_opened"), F.lit(0).alias("n_closed")).distinct()
        reports.append(changes.unionByName(loads).groupBy("loaded_at").agg(
            F.sum("n_opened").alias("n_opened"), F.sum("n_closed").alias("n_closed")).withColumn("table_name", F.lit(name)))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    so_far = Window.partitionBy("table_name").orderBy("loaded_at")  # one row for each load
    return report.select("table_name", "loaded_at", F.sum(F.col("n_opened") - F.col("n_closed")).over(so_far).alias("n_facts"), "n_opened", "n_closed")


def history_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


# Reference SQL (DuckDB): the report, from each load's distinct rows and those of its neighbours.

def _report_sql(table: str, columns: str) -> str:
    return f"""
SELECT '{table}' AS table_name, loaded_at, count(*) FILTER (sent) AS n_facts,
       count(*) FILTER (sent AND NOT before) AS n_opened, count(*) FILTER (before AND NOT sent) AS n_closed
FROM (SELECT *, coalesce(lag(sent) OVER (PARTITION BY {columns} ORDER BY loaded_at), false) AS before
      FROM (SELECT {columns}, l.loaded_at, bool_or(t.loaded_at = l.loaded_at) AS sent
            FROM {table} t CROSS JOIN (SELECT DISTINCT loaded_at FROM {table}) l GROUP BY ALL))
GROUP BY loaded_at"""


LOAD_HISTORY_SQL = " UNION ALL ".join(_report_sql(table, columns) for table, columns in {
    "creature_info": "id, name, height, weight, types",
    "creature_generations": "generation_name, creature_name",
    "creature_moves": "learned_by, move_id, move_name, move_accuracy",
    "creature_habitats": "habitat, creature_name",
    "creature_base_stats": "id, creature_name, base_stat_name, base_stat",
}.items())
