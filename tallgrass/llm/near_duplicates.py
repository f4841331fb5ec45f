"""Join documents whose sets of word n-grams are alike (Jaccard), with a MinHash LSH forest.

1. Documents with equal n-gram sets are copies; one set stands for them.
2. Each set gets a MinHash signature, cut into one path of short labels for each tree
   of the forest. Every tree is stored as its sorted paths, so the sets below any node
   lie side by side.
3. Sets first match on whole paths. How alike these neighbours are tells how many
   pairs whole paths miss, and the matched prefix is shortened, label by label, until
   the expected recall reaches its target. Texts with close copies only keep long
   prefixes and few comparisons; texts near the threshold get short ones.
4. Sets that meet on such a prefix are compared exactly. A pair that meets in several
   trees is compared in one of them. Large meeting places are cut into blocks, and each
   pair of blocks is a task of its own; tasks return a row for each set, never for each
   pair.
5. Connected sets form a class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.llm.components import components
from tallgrass.llm.storage import broadcast_up_to, stored, unused_name

#: Trees of the forest, labels of a path, bits of a label, and sets in one block of an exact comparison.
TREES, LABELS, LABEL_BITS, BLOCK = 24, 6, 10, 512
BROADCAST_ROWS = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
# Lower-cases A-Z, keeps digits, letters and bytes beyond ASCII, and turns the rest into 0.
_FOLD = np.array([ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 0 for c in range(128)] + [*range(128, 256)], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(n: int, base: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Shingler:
    """Hashes the sets of ``n`` consecutive words of texts."""

    def __init__(self, n: int) -> None:
        self.n = n
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        self.up, self.down = _powers(size, int(_ODD)), _powers(size, pow(int(_ODD), -1, 2**64))

    def word_hashes(self, text: str | None) -> np.ndarray:
        """A 64-bit hash of each word, in order; words are cut as everywhere in this package."""
        data = _FOLD[np.frombuffer((text or "").encode(), np.uint8)]
        if len(data) > len(self.up):
            self._grow(2 * len(data))
        inside = np.concatenate([[False], data > 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if not len(edges):
            return np.zeros(0, np.uint64)
        # A polynomial of a word's bytes, shifted so that its place in the text cancels out.
        sums = np.add.reduceat(data * self.up[:len(data)], edges[::2])
        return _mixed(sums * self.down[edges[::2]])

    def shingles(self, text: str | None) -> np.ndarray:
        """The sorted distinct n-gram hashes; a text of fewer words has one n-gram, one without words none."""
        words = self.word_hashes(text)
        n = min(self.n, len(words))
        if not n:
            return words
        grams = sum(words[i:len(words) - n + 1 + i] * self.up[i + 1] for i in range(n))
        return np.unique(_mixed(grams))

    def set_key(self, text: str | None, shingles: np.ndarray) -> bytes:
        """A 128-bit key, equal for equal n-gram sets; texts without words are told apart by their characters."""
        return hashlib.blake2b(shingles.tobytes() or b"text" + (text or "").encode(), digest_size=16).digest()


def prefix_length(threshold: float, trees: int, recall: float, longest: int = LABELS,
                  seen: Sequence[tuple[float, float]] = ()) -> int:
    """The longest prefix that lets the fraction ``recall`` of similar pairs meet in some tree.

    ``seen`` lists (similarity, weight) of pairs that meet on the ``longest`` prefix.
    Each stands for as many pairs as its similarity makes likely to be missed there.
    One more pair, just at the threshold, is taken to exist unseen.
    """
    similarity = np.maximum([threshold, *[s for s, _ in seen]], threshold)
    pairs = np.array([1.0, *[weight for _, weight in seen]]) / (1 - (1 - similarity**longest) ** trees)
    length = longest
    while length > 1 and pairs @ (1 - similarity**length) ** trees > (1 - recall) * pairs.sum():
        length -= 1
    return length


def signatures(spark: SparkSession, documents: DataFrame, shingler: Shingler, trees: int, seed: int) -> DataFrame:
    """The stored (doc_id, text_hash, set_key, paths) of every document; ``paths`` has a number for each tree.

    The number's highest bits are the path's first label, so sorted numbers are a sorted trie.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        factor = rng.integers(0, 2**31, (trees * LABELS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        offset = rng.integers(0, 2**32, (trees * LABELS, 1), np.uint32)
        level = np.uint64(1) << np.arange(LABELS, dtype=np.uint64)[::-1] * np.uint64(LABEL_BITS)
        for batch in batches:
            keys, paths = [], []
            for text in batch.column("text").to_pylist():
                shingles = shingler.shingles(text)
                keys.append(shingler.set_key(text, shingles))
                if not len(shingles):
                    paths.append([])
                    continue
                halves = (shingles >> np.uint64(32)).astype(np.uint32)
                least = np.full((trees * LABELS, 1), 2**32 - 1, np.uint32)
                for at in range(0, len(halves), 4096):  # bounds memory for very long texts
                    hashed = factor * halves[at:at + 4096] + offset
                    least = np.minimum(least, hashed.min(axis=1, keepdims=True))
                labels = _mixed(least.reshape(trees, LABELS).astype(np.uint64) + np.uint64(1)) >> np.uint64(64 - LABEL_BITS)
                paths.append((labels @ level).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(keys, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "set_key", "paths"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return stored(spark, documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sign, f"doc_id {kind}, text_hash long, set_key binary, paths array<long>"), "signatures")


def sorted_tries(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """The stored (tree, path, set_key) of every set in every tree, in order.

    Ranges are cut by the set's key too, so a path that many sets share spans several tasks.
    """
    paths = sets.select(F.posexplode("paths").alias("tree", "path"), "set_key")
    return stored(spark, paths.repartitionByRange("tree", "path", "set_key").sortWithinPartitions("tree", "path", "set_key"), "tries")


def neighbour_similarities(tries: DataFrame, sets: DataFrame) -> list[tuple[float, float]]:
    """(similarity, weight) of sets that are next to each other on a whole path of some tree.

    Every set is paired with the one after it, so a set counts alike however many
    share its path. A similarity is the fraction of equal labels outside the tree
    that brought the pair together; there is a row for each hundredth.
    """
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            tree, path = table["tree"].to_numpy(), table["path"].to_numpy()
            at = np.flatnonzero((tree[1:] == tree[:-1]) & (path[1:] == path[:-1]))
            yield from pa.table({"a": table["set_key"].take(pa.array(at)), "b": table["set_key"].take(pa.array(at + 1))}).to_batches()
            last = batch.slice(max(batch.num_rows - 1, 0)) if batch.num_rows else last

    def similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1) for name in ("paths_a", "paths_b"))
            differing = a ^ b
            equal = sum(((differing >> LABEL_BITS * i) & (1 << LABEL_BITS) - 1 == 0).sum(axis=1) for i in range(LABELS))
            others = max((a.shape[1] - 1) * LABELS, 1)
            yield pa.RecordBatch.from_arrays([pa.array((equal - LABELS) / others), pa.array(1 / (differing == 0).sum(axis=1))],
                                             ["similarity", "weight"])

    pairs = tries.mapInArrow(neighbours, "a binary, b binary")
    for name in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_key").alias(name), F.col("paths").alias(f"paths_{name}")), name)
    found = pairs.select("paths_a", "paths_b").mapInArrow(similarity, "similarity double, weight double")
    return [tuple(row) for row in found.groupBy(F.round("similarity", 2)).agg(F.sum("weight")).collect()]


def meeting_places(spark: SparkSession, tries: DataFrame, length: int) -> DataFrame:
    """(set_key, place, n_blocks): where sets share the first ``length`` labels of a tree's path with others.

    Places with the same sets in several trees count once.
    """
    prefix = F.shiftrightunsigned("path", LABEL_BITS * (LABELS - length))
    paths = tries.select("set_key", F.xxhash64("tree", prefix).alias("place"))
    met = (paths.groupBy("place").agg(F.count("*").alias("n"), F.sum(F.xxhash64("set_key").cast("decimal(38,0)")).alias("members"))
           .where("n > 1").groupBy("n", "members").agg(F.min("place").alias("place"))
           .select("place", F.ceil(F.col("n") / BLOCK).cast("int").alias("n_blocks")))
    return stored(spark, paths.join(broadcast_up_to(stored(spark, met, "places"), BROADCAST_ROWS), "place"), "meetings")


def _links(group: pa.Table, threshold: float) -> pa.Table:
    """Compare the sets of one pair of blocks; a row for each set that has links."""
    place = group["place"][0].as_py()
    keys = group["set_key"].to_pylist()
    chosen = sorted({key: i for i, key in enumerate(keys)}.values(), key=keys.__getitem__)
    group = group.take(pa.array(chosen))
    open_pairs = ~np.eye(len(group), dtype=bool)
    block = group["block"].to_numpy()
    if group["cell"][0].as_py() != 0:  # two different blocks: pairs within one are compared elsewhere
        open_pairs &= block[:, None] != block
    # A pair that also meets at a lesser place is compared there.
    places = group["places"].to_pylist()
    earlier: dict[int, list[int]] = {}
    for i, own in enumerate(places):
        for other in own:
            if other < place:
                earlier.setdefault(other, []).append(i)
    for members in earlier.values():
        if len(members) > 1:
            open_pairs[np.ix_(members, members)] = False
    compared = np.flatnonzero(open_pairs.any(axis=1))
    group, open_pairs = group.take(pa.array(compared, pa.int64())), open_pairs[np.ix_(compared, compared)]
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets], np.int64)
    common = _intersections(sets) if sets else np.zeros((0, 0))
    linked = open_pairs & (common >= threshold * (sizes[:, None] + sizes - common) - 1e-9)
    copies = group["copies"].to_numpy()
    root = np.arange(len(sets))
    while True:  # the least index reachable from each set
        lower = np.minimum(root, np.where(linked, root, len(root)).min(axis=1, initial=len(root)))
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    kept = np.flatnonzero(linked.any(axis=1))
    return pa.table({"set_key": group["set_key"].take(pa.array(kept, pa.int64())), "root": group["set_key"].take(pa.array(root[kept], pa.int64())),
                     "links": pa.array((linked @ copies)[kept], pa.int64())})


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the pairwise intersections of sorted sets."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts[column] > 1
    row, column = row[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((len(sets), len(sets)), np.float32), 2048
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        present = np.zeros((len(sets), width), np.float32)
        present[row[part], column[part] - first] = 1
        common += present @ present.T
    return common


def near_duplicates(spark: SparkSession, documents: DataFrame, threshold: float = 0.8, n: int = 5,
                    trees: int = TREES, recall: float = 0.99999, seed: int = 0) -> DataFrame:
    """Classes of documents whose sets of ``n`` consecutive words have a Jaccard similarity of ``threshold`` or more.

    A row for each row of ``documents`` (doc_id, text): ``doc_id``, ``text_hash``,
    ``class_key`` (equal within a class), ``class_id`` (the class's least document
    id) and ``n_links`` (rows that this one is similar to, copies included). A class
    holds all documents connected by links. A text with fewer words than ``n`` is one
    n-gram; texts without words, and null texts as empty ones, are similar to equal
    texts only. The fraction ``recall`` of similar pairs is expected to be found; every
    link is verified. Very long texts are compared whole. Without documents there are no
    rows.
    """
    shingler = Shingler(n)
    signed = signatures(spark, documents, shingler, trees, seed)
    sets = stored(spark, signed.groupBy("set_key").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.any_value("paths").alias("paths")), "sets")
    tries = sorted_tries(spark, sets)
    # Similarities near the threshold are uncertain by a few hundredths.
    seen = [(s, weight) for s, weight in neighbour_similarities(tries, sets) if s >= threshold - 0.05]
    meetings = meeting_places(spark, tries, prefix_length(threshold, trees, recall, seen=seen))
    places = meetings.groupBy("set_key").agg(F.collect_list(F.struct("place", "n_blocks")).alias("places"))
    meeting = stored(spark, places.join(sets.drop("paths"), "set_key"), "meeting-sets")
    ids = meeting.select(F.col("first_id").alias("doc_id")).distinct()
    texts = documents.select("doc_id", "text").join(
        broadcast_up_to(ids, BROADCAST_ROWS), documents["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets_ = [(shingler.set_key(t, s), s.tobytes()) for t in batch.column("text").to_pylist() for s in [shingler.shingles(t)]]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in sets_], pa.binary()) for i in (0, 1)], ["set_key", "shingles"])

    # Sets that share their first id with another text are told apart by their key.
    content = texts.mapInArrow(shingled, "set_key binary, shingles binary").join(meeting, "set_key")
    block = F.pmod(F.xxhash64("set_key"), F.col("at.n_blocks")).cast("int")
    cells = (content.select("*", F.explode("places").alias("at")).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("at.n_blocks") - 1)))
             .select(F.col("at.place").alias("place"), "set_key", "shingles", "copies", "block", F.col("places.place").alias("places"),
                     # 0 for a block with itself, else a number for the pair of blocks.
                     F.when(F.col("other") == F.col("block"), 0)
                     .otherwise(1 + F.least("other", "block") * F.col("at.n_blocks") + F.greatest("other", "block")).cast("int").alias("cell"),
                     F.when(F.col("other") == F.col("block"), F.col("block")).otherwise(-1).alias("own")))
    links = stored(spark, cells.groupBy("place", "cell", "own").applyInArrow(
        lambda group: _links(group, threshold), "set_key binary, root binary, links long"), "links")
    classes = components(spark, links.select(F.col("set_key").alias("a"), F.col("root").alias("b")))
    n_links = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    member = (sets.drop("paths").join(classes.withColumnRenamed("node", "set_key"), "set_key", "left").join(n_links, "set_key", "left")
              .select("set_key", "first_id", F.coalesce("root", "set_key").alias("class_key"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    member = stored(spark, member, "members")
    first = member.groupBy("class_key").agg(F.min("first_id").alias("class_id"), F.count("*").alias("n_sets"))
    # Most sets are alone in their class; only classes of several sets need the join.
    several = stored(spark, first.where("n_sets > 1").drop("n_sets"), "classes")
    named = (member.join(broadcast_up_to(several, BROADCAST_ROWS), "class_key", "left")
             .select("set_key", "class_key", F.coalesce("class_id", "first_id").alias("class_id"), "n_links"))
    return signed.drop("paths").join(named, "set_key").select("doc_id", "text_hash", "class_key", "class_id", "n_links")


def keep_one(spark: SparkSession, documents: DataFrame, **options: float) -> DataFrame:
    """``documents`` with one row left of each class of near duplicates: that of the least id.

    Rows without an id stay only where their class has no other. The columns are unchanged.
    """
    found = near_duplicates(spark, documents, **options)
    text_hash, kept_id, kept_hash = (unused_name(documents, name) for name in ("text_hash", "kept_id", "kept_hash"))
    kept = found.groupBy("class_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("kept")).select(
        F.col("kept.doc_id").alias(kept_id), F.col("kept.text_hash").alias(kept_hash))
    kept = stored(spark, kept, "kept")
    hashed = documents.withColumn(text_hash, F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(kept[kept_id]) & (hashed[text_hash] == kept[kept_hash])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", text_hash]).drop(text_hash)
