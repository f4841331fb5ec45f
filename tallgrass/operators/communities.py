"""Communities of members that share items, by passing labels over the member-item graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrass.session import checkpoint_root

#: Parts into which the rows of one item or community are dealt for a join.
PARTS = 32

#: The votes of an item, shared among its members. Whole numbers add up alike in any order.
VOTES = 10**9


def _join_spread(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Join one row of ``values`` to all ``rows`` with its ``key``, in several tasks for each key."""
    copies = values.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("part", F.pmod(F.xxhash64("member"), F.lit(PARTS)).cast("int")).join(copies, [key, "part"]).drop("part")


def communities(memberships: DataFrame) -> DataFrame:
    """(member, community, n_members) for every member in ``memberships`` (member, item).

    Every member starts with a label of its own. In turn, each item takes the label that
    most of its members have, and each member the label for which its items vote most; an
    item's votes are divided among its members, so common items say little. Ties go to the
    least label. A turn either adds to the votes that agree with their member or leaves them
    equal and lowers labels, so the labels settle. The result depends neither on the order of
    the rows nor on their partitions. ``community`` is its least member.

    Groups have to be clear: where members share more than about a tenth of their items with
    other groups, those groups may end up as one community.

    Repeated rows count once and rows with nulls are left out. A member that shares no item
    is a community of its own.
    """
    checkpoint_root(memberships.sparkSession)
    known = memberships.select("member", "item").where("member IS NOT NULL AND item IS NOT NULL").distinct().checkpoint()
    shared = known.groupBy("item").agg(F.count("*").alias("n")).where("n > 1").select("item", F.floor(F.lit(VOTES) / F.col("n")).alias("votes"))
    edges = _join_spread(known, shared, "item").checkpoint()
    labels = edges.select("member", F.col("member").alias("label")).distinct()
    settled = False
    while not settled:
        counted = edges.join(labels, "member").groupBy("item", "label").agg(F.count("*").alias("n"))
        of_items = counted.groupBy("item").agg(F.min(F.struct(-F.col("n"), "label"))["label"].alias("label"))
        voted = _join_spread(edges, of_items, "item").groupBy("member", "label").agg(F.sum("votes").alias("n"))
        changed = voted.groupBy("member").agg(F.min(F.struct(-F.col("n"), "label"))["label"].alias("label")).checkpoint()
        settled = changed.join(labels, ["member", "label"], "left_anti").isEmpty()
        labels = changed
    groups = labels.groupBy("label").agg(F.min("member").alias("community"), F.count("*").alias("n_members"))
    alone = known.select("member").distinct().join(labels, "member", "left_anti")
    return _join_spread(labels, groups, "label").select("member", "community", "n_members").unionByName(
        alone.select("member", F.col("member").alias("community"), F.lit(1).cast("bigint").alias("n_members")))
