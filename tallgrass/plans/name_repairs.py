"""Repairs for names that match no creature: the creatures spelled most like them.

Comparing every orphan with every creature grows with the product of both. Two names within
``k`` edits have a common remainder after at most ``k`` deletions from each, so names are
indexed by their remainders and only those that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainders(name: Column, deletions: int) -> Column:
    """All distinct strings left of a name after at most so many characters are deleted."""
    left = F.array(name)
    for _ in range(deletions):
        shorter = F.transform(left, lambda s: F.transform(
            F.filter(F.sequence(F.lit(0), F.char_length(s)), lambda i: i > 0),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.char_length(s)))))
        left = F.array_distinct(F.concat(left, F.flatten(shorter)))
    return left


def suggest_repairs(orphans: DataFrame, creatures: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each orphan ``name``, the creature names at its least edit distance, if that is at most ``max_distance``.

    ``orphans`` and ``creatures`` have a column ``name``. Insertions, deletions and
    replacements of code points count one each; nothing is trimmed or folded. An orphan
    without a near name has one row with a null ``suggestion``. The index holds about
    n^k / k! remainders of a name of n characters, for k edits.
    """
    orphans = orphans.select("name").distinct()
    known = creatures.where("name IS NOT NULL").select(F.col("name").alias("suggestion")).distinct()
    # Spark takes the index to be as small as the names themselves and would send all of it to every task.
    index = known.select("suggestion", F.explode(remainders(F.col("suggestion"), max_distance)).alias("rest")).hint("merge")
    near = (orphans.select("name", F.explode(remainders(F.col("name"), max_distance)).alias("rest")).join(index, "rest")
            .select("name", "suggestion").distinct()
            .select("name", "suggestion", F.levenshtein("name", "suggestion").alias("distance")).where(F.col("distance") <= max_distance))
    nearest = near.groupBy("name", "distance").agg(F.collect_list("suggestion").alias("suggestions")).groupBy("name").agg(
        F.min(F.struct("distance", "suggestions")).alias("least"))
    return orphans.join(nearest, "name", "left").select(
        "name", F.explode_outer("least.suggestions").alias("suggestion"), "least.distance",
        F.greatest(F.size("least.suggestions"), F.lit(0)).cast("bigint").alias("n_suggestions"))
