"""Telling the few values that occur very often from the many that do not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Keys that may hold a large share of all rows are looked up apart from the others; at most so many.
HOT_KEYS = 10_000


def least_count_of_most_frequent(counts: DataFrame, n: str | Column, most: int) -> int:
    """The least power of two that at most ``most`` rows of ``counts`` reach with their count ``n``.

    Only the numbers of rows for each power of two reach the driver.
    """
    level = F.floor(F.log2(F.col(n) if isinstance(n, str) else n)).cast("int")
    rows = {r["level"]: r["count"] for r in counts.groupBy(level.alias("level")).count().collect() if r["level"] is not None}
    reached, least = 0, max(rows, default=0) + 1
    while least > 0 and reached + rows.get(least - 1, 0) <= most:
        least -= 1
        reached += rows.get(least, 0)
    return 2**least


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], n: str) -> DataFrame:
    """Inner join of ``rows`` with one row of ``groups`` for each key, where ``n`` counts the key's rows.

    The at most ``HOT_KEYS`` largest groups are broadcast, so that no task gets all
    rows of one of them. What is left is joined by shuffling: none of its keys holds
    more than about one in ``HOT_KEYS`` of all rows. Both tables should be stored ones.
    """
    least = least_count_of_most_frequent(groups, n, HOT_KEYS)
    hot = F.broadcast(groups.where(F.col(n) >= least))
    joined = rows.join(hot, keys)
    if least == 1:
        return joined
    return joined.unionByName(rows.join(hot.select(*keys), keys, "left_anti").join(groups.where(F.col(n) < least), keys))
