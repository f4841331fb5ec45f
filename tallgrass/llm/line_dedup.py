"""Drop lines that many documents share, with a perfect hash in place of a join.

1. Count in how many documents each line occurs.
2. The lines to drop are dealt over shards by their hash. A minimal perfect hash
   gives each line of a shard a place of its own, without storing the lines; at
   that place stand a fingerprint, the number of documents and the document that
   keeps the line.
3. Documents probe these arrays with all their lines at once. The lines found most
   often fit into memory and need no shuffle. Where there are more, line hashes meet
   the other shards in sorted order, one shard in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.llm.frequency import least_count_of_most_frequent
from tallgrass.llm.storage import stored
from tallgrass.llm.words import LOWER, UPPER

#: White space that does not count at either end of a line.
BLANKS = " \t\n\x0b\x0c\r"
#: Lines kept in every task's memory (about 26 MB), and lines of one shard.
LOCAL_LINES, SHARD_LINES = 1 << 20, 1 << 15
#: Bits for each line at every level of the perfect hash: more bits, fewer levels.
SPREAD = 2

SHARD_SCHEMA = "shard int, sizes array<long>, bits binary, prints binary, counts binary, keepers binary"


class Index(NamedTuple):
    """Several shards of one perfect hash, laid end to end."""

    sizes: np.ndarray  # bits of each (shard, level)
    starts: np.ndarray  # where they begin
    words: np.ndarray  # all bits
    ranks: np.ndarray  # bits set before each word
    prints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray


def line_keys(text: Column) -> tuple[Column, Column]:
    """The lines of a text, and for each its key: without white space around it, A-Z in lower case.

    A null or empty text is one empty line.
    """
    text = F.coalesce(text, F.lit(""))
    return F.split(text, "\n", -1), F.transform(F.split(F.translate(text, UPPER, LOWER), "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)))


def line_hashes(keys: Column, min_chars: int) -> tuple[Column, Column]:
    """Two 64-bit hashes of each key; both are 0 for a key of fewer than ``min_chars`` characters."""
    def hashed(seed: int) -> Column:
        return F.transform(keys, lambda k: F.when(F.char_length(k) >= min_chars, F.xxhash64(F.lit(seed), k)).otherwise(F.lit(0)))

    return hashed(1), hashed(2)


def _slots(first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
    """A hash of each line for one level of the perfect hash."""
    x = first + second * np.uint64(2 * level + 1)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def build_shard(lines: pa.Table) -> pa.Table:
    """The perfect hash of one shard's distinct lines (first, second, n_documents, keeper) and its arrays.

    A line that is alone in its slot at some level is placed there; the others try
    again at the next level. A line's place is the number of slots taken before its own.
    """
    first, second = (lines[c].to_numpy().view(np.uint64) for c in ("first", "second"))
    left, sizes, bits, order = np.arange(len(first)), [], [], []
    while len(left):
        size = -(-SPREAD * len(left) // 64) * 64
        slot = (_slots(first[left], second[left], len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(slot, minlength=size) == 1
        placed = alone[slot]
        order.append(left[placed][np.argsort(slot[placed])])
        sizes.append(size)
        bits.append(np.packbits(alone, bitorder="little"))
        left = left[~placed]
    order = np.concatenate(order)
    arrays = [second[order], lines["n_documents"].to_numpy()[order], lines["keeper"].to_numpy()[order]]
    return pa.table({"shard": lines["shard"][:1], "sizes": pa.array([sizes], pa.list_(pa.int64())),
                     "bits": pa.array([np.concatenate(bits).tobytes()], pa.binary()),
                     **{name: pa.array([a.tobytes()], pa.binary()) for name, a in zip(("prints", "counts", "keepers"), arrays, strict=True)}})


def perfect_hash(lines: DataFrame, n_shards: int) -> DataFrame:
    """The shards of an index over distinct ``lines`` (first, second, n_documents, keeper)."""
    return (lines.withColumn("shard", F.pmod("first", F.lit(n_shards)).cast("int"))
            .groupBy("shard").applyInArrow(build_shard, SHARD_SCHEMA))


def load_index(shards: list[dict], n_shards: int) -> Index:
    """Lay shards end to end; shards without lines have no levels."""
    depth = max((len(s["sizes"]) for s in shards), default=0)
    sizes = np.zeros((n_shards, depth), np.int64)
    for s in sorted(shards, key=lambda s: s["shard"]):
        sizes[s["shard"], :len(s["sizes"])] = s["sizes"]
    ordered = sorted(shards, key=lambda s: s["shard"])
    bits, prints, counts, keepers = (b"".join(s[name] for s in ordered) for name in ("bits", "prints", "counts", "keepers"))
    words = np.frombuffer(bits, np.uint64)
    ranks = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
    return Index(sizes, (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape), words, ranks,
                 np.frombuffer(prints, np.uint64), np.frombuffer(counts, np.int64), np.frombuffer(keepers, np.int64))


def probe(index: Index, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The place of each line in the index's arrays, or -1 for a line that it does not hold."""
    place = np.full(len(first), -1, np.int64)
    shard = first.view(np.int64) % len(index.sizes)
    left = np.flatnonzero(first)
    first, second = first.view(np.uint64), second.view(np.uint64)
    for level in range(index.sizes.shape[1]):
        size = index.sizes[shard[left], level]
        left, size = left[size > 0], size[size > 0]
        slot = index.starts[shard[left], level] + (_slots(first[left], second[left], level) % size.astype(np.uint64)).astype(np.int64)
        word, bit = index.words[slot >> 6], (slot & 63).astype(np.uint64)
        taken = (word >> bit & np.uint64(1)).astype(bool)
        before = word[taken] & ((np.uint64(1) << bit[taken]) - np.uint64(1))
        place[left[taken]] = index.ranks[slot[taken] >> 6] + np.bitwise_count(before)
        left = left[~taken]
    found = np.flatnonzero(place >= 0)
    place[found[index.prints[place[found]] != second[found]]] = -1
    return place


def distinct_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, first, second): the hashes of each row's distinct lines that are long enough."""
    first, second = line_hashes(line_keys(F.col("text"))[1], min_chars)
    each = F.explode(F.array_distinct(F.arrays_zip(first.alias("first"), second.alias("second"))))
    return documents.select("doc_id", each.alias("line")).select("doc_id", "line.first", "line.second").where("first <> 0")


def shared_lines(spark: SparkSession, documents: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """The stored (first, second, n_documents, keeper) of every line in at least ``min_documents`` documents.

    ``keeper`` is the hash of the greatest document id that holds the line.
    """
    return stored(spark, distinct_lines(documents, min_chars).distinct().groupBy("first", "second").agg(
        F.count("*").alias("n_documents"), F.xxhash64(F.max("doc_id")).alias("keeper")).where(F.col("n_documents") >= min_documents), "shared-lines")


def _dropped_elsewhere(documents: DataFrame, lines: DataFrame, n_lines: int, min_chars: int, local: Index) -> DataFrame:
    """(doc_id, more): hashes of the lines that a document loses, for ``lines`` beyond the ``local`` ones.

    Local lines are left out before the shuffle, so no line sends many rows to one shard.
    """
    @F.arrow_udf("boolean")
    def elsewhere(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(probe(local, first.to_numpy(), second.to_numpy()) < 0)

    n_shards = -(-n_lines // SHARD_LINES)
    each = distinct_lines(documents, min_chars).where(elsewhere("first", "second")).withColumn(
        "shard", F.pmod("first", F.lit(n_shards)).cast("int"))
    both = (perfect_hash(lines, n_shards).unionByName(each, allowMissingColumns=True).withColumn("own", F.xxhash64("doc_id"))
            .repartition("shard").sortWithinPartitions("shard", F.col("sizes").isNull()))

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, index = None, None
        for batch in batches:
            heads = np.flatnonzero(batch.column("sizes").is_valid())
            bounds = sorted({0, *heads, len(batch)})
            for start, end in zip(bounds, bounds[1:], strict=False):
                part = batch.slice(start, end - start)
                if start in heads:
                    head = part.slice(0, 1).to_pylist()[0]
                    shard, index, part = head["shard"], load_index([{**head, "shard": 0}], 1), part.slice(1)
                if index is None or not len(part):
                    continue
                part = part.filter(pa.compute.equal(part.column("shard"), shard))
                place = probe(index, part.column("first").to_numpy(), part.column("second").to_numpy())
                lost = (place >= 0) & (index.keepers[place] != part.column("own").to_numpy())
                yield part.select(["doc_id", "first", "second"]).filter(pa.array(lost))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (both.mapInArrow(probed, f"doc_id {kind}, first long, second long")
            .groupBy("doc_id").agg(F.collect_list(F.struct("first", "second")).alias("more")))


def drop_shared_lines(spark: SparkSession, documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``documents`` without lines that stand in at least ``min_documents`` of them, save in the one of the greatest id.

    Lines are equal if their keys are (see :func:`line_keys`); shorter keys than
    ``min_chars`` characters are never dropped. ``text`` holds the lines that stay, and
    ``n_lines`` and ``n_dropped`` are added in place of columns of these names. A null
    text stays null and counts as one empty line. Rows of one id are one document, rows
    without an id are one more that comes before all others. No rows give no rows.
    """
    lines = shared_lines(spark, documents.select("doc_id", "text"), min_chars, min_documents)
    least = least_count_of_most_frequent(lines, "n_documents", LOCAL_LINES)
    local = lines.where(F.col("n_documents") >= least)
    n_local = local.count()
    n_shards = max(1, -(-n_local // SHARD_LINES))
    shards = [row.asDict() for row in perfect_hash(local, n_shards).collect()]  # at most LOCAL_LINES lines
    index = load_index(shards, n_shards)

    @F.arrow_udf("array<boolean>")
    def lost(first: pa.Array, second: pa.Array, own: pa.Array) -> pa.Array:
        a, b = (x.flatten().to_numpy(zero_copy_only=False) for x in (first, second))
        place = probe(index, a, b)
        sizes = first.value_lengths().to_numpy(zero_copy_only=False)
        gone = (place >= 0) & (np.append(index.keepers, 0)[place] != np.repeat(own.to_numpy(), sizes))
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(gone))

    kept = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = documents.select(F.struct(*kept).alias("row"), "doc_id", "text")
    first, second = line_hashes(line_keys(F.col("text"))[1], min_chars)
    n_others = lines.count() - n_local
    if n_others:
        more = _dropped_elsewhere(documents.select("doc_id", "text"), lines.where(F.col("n_documents") < least), n_others, min_chars, index)
        more = more.withColumnRenamed("doc_id", "of")
        rows = rows.join(more, rows["doc_id"].eqNullSafe(more["of"]), "left").drop("of")
        rest = F.transform(F.arrays_zip(first.alias("first"), second.alias("second")), lambda h: F.coalesce(F.array_contains("more", h), F.lit(False)))
    marked = rows.withColumn("lost", lost(first, second, F.xxhash64("doc_id")))
    if n_others:
        marked = marked.withColumn("lost", F.zip_with("lost", rest, lambda a, b: a | b))
    lines_of = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    left = F.array_join(F.filter(lines_of, lambda line, i: ~F.get("lost", i)), "\n")
    n_dropped = F.size(F.filter("lost", lambda gone: gone))
    text = F.when(n_dropped == 0, F.col("text")).otherwise(left).alias("text")
    added = F.struct(text, F.size("lost").cast("long").alias("n_lines"), n_dropped.cast("long").alias("n_dropped"))
    return marked.select("row", added.alias("new")).select(
        *[F.col("new.text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")],
        "new.n_lines", "new.n_dropped")
