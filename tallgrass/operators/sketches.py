"""Approximate aggregates with bounded memory per group.

- Distinct counts use the Apache DataSketches HLL sketch (``hll_sketch_agg``):
  a small group is kept as a list of 26-bit hash coupons, which counts it
  exactly in practice, and only a large group grows into 2^lg_k four-bit
  registers (relative standard error 1.04 / 2^(lg_k/2), 0.8% at lg_k = 14).
  Sketches merge across tasks, so a hot group never sits in one buffer.
- Quantiles use the Greenwald-Khanna summary behind ``percentile_approx``,
  whose rank error is at most 1/accuracy of the group's size.
- Heavy hitters use the frequent-items sketch behind ``approx_top_k``: a
  bounded map of counters whose estimates are within a small fraction of the
  total, mergeable across tasks, in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: list[str], column: str, alias: str,
                              lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``column`` values per group (a double)."""
    sketch = F.hll_sketch_agg(F.col(column), lg_k)
    return df.groupBy(*group).agg(F.hll_sketch_estimate(sketch).cast("double").alias(alias))


def approx_quantiles(df: DataFrame, group: list[str], column: str, qs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row per group and q with an approximate q-quantile of ``column``.

    The value returned is one of the group's values; its rank is within
    size/accuracy of q * size.
    """
    probs = F.array(*(F.lit(q) for q in qs))
    per_group = df.groupBy(*group).agg(F.percentile_approx(column, probs, accuracy).alias("_v"))
    return per_group.select(*group, F.posexplode("_v").alias("_i", "value")).select(
        *group, F.element_at(probs, F.col("_i") + 1).alias("q"), "value")


def heavy_hitters(df: DataFrame, column: str, report_share: float, k: int = 100,
                  max_items_tracked: int = 100_000) -> DataFrame:
    """Values whose estimated share of all rows is at least ``report_share``.

    One aggregation computes the row count and the frequent-items sketch
    (``approx_top_k``) in the same pass. With ``max_items_tracked`` counters
    the count error is a few parts in 10^5 of the total, so a threshold set
    between the share that must be reported and the share that must not be
    separates the two. ``k`` bounds the candidates returned and must be at
    least 1 / ``report_share``. Output: (value, est_share).
    """
    if k * report_share < 1:
        raise ValueError("k must be at least 1 / report_share")
    summary = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k({column}, {int(k)}, {int(max_items_tracked)})").alias("top"))
    items = summary.select("n", F.explode("top").alias("t"))
    share = F.col("t.count") / F.col("n")
    return items.where(share >= report_share).select(F.col("t.item").alias(column), share.alias("est_share"))
