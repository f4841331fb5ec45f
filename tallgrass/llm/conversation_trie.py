"""The prefix trie of conversations: which of them begin alike, and what sharing those beginnings saves.

A node is a distinct sequence of first turns. Comparing every turn of every
conversation is wasted where whole stretches agree, so

1. turns are hashed in blocks of fixed length, and conversations are grouped by the
   digest of all blocks so far;
2. only inside blocks where the members of a group part are single turns compared;
3. all other nodes inside a block have the members of the block's end and follow from it.

A node is named by its least conversation and its depth. A conversation names the nodes
from the depth on at which it is the least member, so each node's parent and the
totals of its subtree are sums over member conversations, whatever the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallgrass.llm.frequency import join_groups
from tallgrass.llm.storage import stored

#: Turns of one block.
BLOCK = 4
#: Conversations whose ids are joined into one row before a node's rows are hashed in order.
IDS_A_ROW = 1024

_END, _EDGE = "depth = n_turns", f"depth % {BLOCK} = 0 OR depth = n_turns"


class Trie(NamedTuple):
    """``nodes``: one row each; ``ends``: (conv_id, depth, member), the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _beginnings(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every beginning of every conversation, the empty one (depth 0) included.

    ``a`` and ``b`` are a digest of the first ``depth`` turns, ``start_a`` and ``start_b``
    that of the turns before the current block. ``size`` is the length of the last turn
    and ``total`` that of all so far, in bytes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.octet_length(text).cast("long").alias("size"),
        *[F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in enumerate("ab")])
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    # A turn's hash includes its place, so that the exclusive or of several tells their order.
    digested = hashed.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", F.count("*").over(Window.partitionBy("conv_id")).cast("int").alias("n_turns"), "size",
        F.sum("size").over(so_far).alias("total"), *[F.bit_xor(F.xxhash64("depth", c)).over(so_far).alias(c) for c in "ab"])
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    starts = [F.coalesce(F.last(F.when(F.col("depth") % BLOCK == 0, F.col(c)), True).over(before), F.lit(0)).alias(f"start_{c}") for c in "ab"]
    digested = stored(spark, digested.select("*", *starts), "turn-digests")
    known = digested.where("depth = 1").select("conv_id", "n_turns")
    if conversations is not None:
        listed = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(0).alias("n_turns"))
        known = known.unionByName(listed).groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"))
    zeros = [F.lit(0).cast("long").alias(c) for c in ("size", "total", "a", "b", "start_a", "start_b")]
    return digested.unionByName(stored(spark, known.select("conv_id", F.lit(0).alias("depth"), "n_turns", *zeros), "empty-beginnings"))


def _compared(spark: SparkSession, beginnings: DataFrame) -> DataFrame:
    """The stored beginnings at block edges, and single turns of those blocks inside which conversations part."""
    edges = beginnings.where(_EDGE)
    start = (F.floor((F.col("depth") - 1) / BLOCK) * BLOCK).cast("int").alias("start")
    onward = edges.where("depth > 0").select(start, "start_a", "start_b", F.struct("depth", "a", "b").alias("next"))
    stopped = edges.where(f"{_END} AND depth % {BLOCK} = 0").select(
        F.col("depth").alias("start"), F.col("a").alias("start_a"), F.col("b").alias("start_b"), F.lit(None).alias("next"))
    keys = ["start", "start_a", "start_b"]
    ways = onward.unionByName(stopped).groupBy(*keys, "next").agg(F.count("*").alias("n"))
    parting = stored(spark, ways.groupBy(*keys).agg(F.count("*").alias("ways"), F.sum("n").alias("n")).where("ways > 1"), "parting-blocks")
    inside = join_groups(beginnings.where(f"NOT ({_EDGE})").withColumn("start", start), parting, keys, "n")
    return stored(spark, edges.unionByName(inside.select(*edges.columns)).drop("start_a", "start_b"), "compared-beginnings")


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text), with integer ids.

    Each node has ``conv_id`` (its least member) and ``depth``, ``parent_conv_id`` (null at
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (of its subtree) and ``saved_bytes``:
    text that its subtree would hold again if no beginnings were shared. Turns are ordered by
    ``turn``, null first; those of one number in a fixed order. A null role or text is an
    empty one. Rows without ``conv_id`` are left out. ``conversations`` may list the ids of
    conversations that have no turns; they end at the root. No conversations give no nodes.
    """
    beginnings = _beginnings(spark, turns, conversations)
    compared = _compared(spark, beginnings)
    digest = ["depth", "a", "b"]
    groups = stored(spark, compared.groupBy(*digest).agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.count_if(F.expr(_END)).alias("n_ends")), "trie-groups")
    members = join_groups(compared, groups, digest, "n_convs").drop("a", "b")

    own = Window.partitionBy("conv_id")
    elsewhere = F.col("node") != F.col("conv_id")
    # What a conversation shares with lesser ones: down to which depth, with how many bytes, and in whose node it parts.
    members = stored(spark, members.select(
        "*", F.min(F.when(~elsewhere, F.col("depth"))).over(own).alias("first_depth"),
        F.coalesce(F.max(F.when(elsewhere, F.col("total"))).over(own), F.lit(0)).alias("shared"),
        F.max(F.when(elsewhere, F.struct("depth", "node"))).over(own)["node"].alias("parent"),
        F.max(F.when(~elsewhere & F.expr(f"{_END} AND n_ends = n_convs"), 1).otherwise(0)).over(own).alias("leaf")), "trie-members")

    before = F.col("total") - F.col("size")
    totals = members.groupBy("node", "depth").agg(
        F.count("*").alias("n_convs"), F.count_if(F.expr("first_depth <= depth + 1 AND n_turns > depth")).alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("shared") - before, F.lit(0))).alias("saved"), F.max(before).alias("before"))
    totals = totals.select(F.col("node").alias("conv_id"), "depth", F.struct("n_convs", "n_children", "n_leaves", "saved", "before").alias("at"))

    names = members.where(_END).where("first_depth IS NOT NULL").select("conv_id", "first_depth", "parent")
    nodes = beginnings.select("conv_id", "depth", before.alias("before")).join(names, "conv_id").where("depth >= first_depth").join(
        totals, ["conv_id", "depth"], "left")
    # A node that was not compared has the members of the next one that was.
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.withColumn("next", F.last("at", True).over(below)).select(
        "conv_id", F.col("depth").cast("long"), F.when(F.col("depth") == F.col("first_depth"), F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "next.n_convs", F.coalesce("at.n_children", F.lit(1)).alias("n_children"), "next.n_leaves",
        (F.col("next.saved") + (F.col("next.n_convs") - 1) * (F.col("next.before") - F.col("before"))).alias("saved_bytes"))
    ends = members.where(_END).select(F.col("node").alias("conv_id"), F.col("depth").cast("long"), F.col("conv_id").alias("member"))
    return Trie(nodes, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): the SHA-256 of each node's ending conversations, ascending and joined by commas.

    Ids are sorted and joined in short ranges first. A node's ranges then pass through the
    hash one after another, so the largest node takes no more memory than any other.
    """
    ranges = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / IDS_A_ROW).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("member")), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
                if (conv_id, depth) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])

    ordered = ranges.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range")
    return ordered.mapInArrow(hashed, "conv_id long, depth long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    conv_id, depth, digest = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.record_batch({"conv_id": pa.array(conv_id, pa.int64()), "depth": pa.array(depth, pa.int64()), "ends_sha256": pa.array(digest, pa.string())})
