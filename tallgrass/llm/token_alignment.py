"""Align the tokens of two tokenizers on the same texts, and weigh the links between them.

Both token sequences cover the same bytes. Where a token of each ends at the same byte
there is a cut, and the tokens between two cuts form a group whose members are linked.

1. Texts are cut into lanes of equal length. A state vector holds each lane's place in
   both sequences; every step moves all lanes at once, the one behind or both at a cut,
   and lanes that are done leave the vector. Steps depend on a lane's length only.
2. How many documents link a pair of tokens is counted per task, then over all.
3. Documents look their links up among the most frequent pairs, which fit into memory;
   pairs beyond these are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.llm.frequency import least_count_of_most_frequent
from tallgrass.llm.packing import Tokenizer
from tallgrass.llm.storage import stored

#: Bytes of one lane, of the texts aligned at once, and pairs of tokens held in memory (12 bytes each).
LANE, TOGETHER, LOCAL_PAIRS = 256, 1 << 19, 1 << 20
#: Tokens of one vocabulary in a group from which repeated ids are counted before they are linked.
SMALL_GROUP = 16
#: Links that a task counts before it passes them on.
PENDING = 1 << 20


class Tokenizers(NamedTuple):
    """A byte-level vocabulary's rank file and a piece model, as their files' contents."""

    ranks: bytes
    pieces: bytes


class Alignment(NamedTuple):
    """Token ids of one text in both vocabularies, and how many of each stand before the end of every group."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The sorted values that two ascending arrays share, found in all lanes (starts, stops] at once."""
    last = np.iinfo(np.int64).max
    a, b = np.append(a_ends, last), np.append(b_ends, last)
    at_a, at_b = np.searchsorted(a, starts, "right"), np.searchsorted(b, starts, "right")
    cuts = []
    while len(stops):
        end_a, end_b = a[at_a], b[at_b]
        cuts.append(end_a[(end_a == end_b) & (end_a <= stops)])
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        going = np.minimum(end_a, end_b) < stops
        if not going.all():
            at_a, at_b, stops = at_a[going], at_b[going], stops[going]
    return np.sort(np.concatenate(cuts)) if cuts else np.zeros(0, np.int64)


class Aligner:
    """Both tokenizers with the sizes of all their tokens."""

    def __init__(self, files: Tokenizers) -> None:
        self.words = Tokenizer(files.ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        a_bytes = [token for token, _ in sorted(self.words.ranks.items(), key=lambda item: item[1])]
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(token) for token in tokens]) for tokens in (a_bytes, self.b_bytes))

    def align(self, texts: list[str | None]) -> list[Alignment]:
        """An alignment of each text with a space before it; without tokens if either vocabulary does not give its bytes back."""
        nothing = np.zeros(0, np.int64)
        found = [Alignment(nothing, nothing, nothing, nothing)] * len(texts)
        rows, a_ids, b_ids = [], [], []
        filled = [i for i, text in enumerate(texts) if text]
        for i, b in zip(filled, self.pieces.encode([texts[i] for i in filled], num_threads=1), strict=True):
            text = " " + texts[i]
            a, data = self.words.encode_words(text), text.encode()
            a = np.array(a)
            if self.a_sizes[a].sum() == len(data) and b"".join(map(self.b_bytes.__getitem__, b)) == data:  # bytes are never replaced in a
                rows.append(i)
                a_ids.append(a)
                b_ids.append(np.array(b))
        if not rows:
            return found
        # Laid end to end, texts are one long sequence with a cut after each.
        a_ends, b_ends = np.cumsum(self.a_sizes[np.concatenate(a_ids)]), np.cumsum(self.b_sizes[np.concatenate(b_ids)])
        starts = np.arange(0, a_ends[-1], LANE)
        cuts = common_ends(a_ends, b_ends, starts, np.minimum(starts + LANE, a_ends[-1]))
        a_cuts, b_cuts = np.searchsorted(a_ends, cuts, "right"), np.searchsorted(b_ends, cuts, "right")
        a_last, b_last = np.cumsum([len(a) for a in a_ids]), np.cumsum([len(b) for b in b_ids])
        bounds = np.append(0, np.searchsorted(a_cuts, a_last, "right"))
        for k, i in enumerate(rows):
            own = slice(bounds[k], bounds[k + 1])
            found[i] = Alignment(a_ids[k], b_ids[k], a_cuts[own] - (a_last[k] - len(a_ids[k])), b_cuts[own] - (b_last[k] - len(b_ids[k])))
        return found


def _multiplicities(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id, n): how often each id stands in each group."""
    sizes = np.diff(ends, prepend=0)
    group = np.repeat(np.arange(len(ends)), sizes)
    if sizes.max() <= SMALL_GROUP:  # repeated ids are added up with the links
        return group, ids, np.ones(len(ids), np.int64)
    keys, n = np.unique(group << 20 | ids, return_counts=True)
    return keys >> 20, keys & (1 << 20) - 1, n


def links(found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """The distinct linked pairs of an alignment as ``a << 20 | b``, ascending, and how many links each has.

    Groups are multiplied out by their distinct ids, so a long run of one token stays small.
    """
    if not len(found.a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    group_a, a, n_a = _multiplicities(found.a, found.a_ends)
    group_b, b, n_b = _multiplicities(found.b, found.b_ends)
    width = np.bincount(group_b, minlength=len(found.a_ends))
    first = np.cumsum(width) - width
    row = np.repeat(np.arange(len(a)), width[group_a])
    nth = np.arange(len(row)) - np.repeat(np.cumsum(width[group_a]) - width[group_a], width[group_a])
    other = first[group_a[row]] + nth
    pairs, n = a[row] << 20 | b[other], n_a[row] * n_b[other]
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    return pairs[starts], np.add.reduceat(n[order], starts)


SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_COLUMNS = ("a", "b", "a_ends", "b_ends")
_TYPES = ("<u2", "<u2", "<i4", "<i4")


def _alignments(batch: pa.RecordBatch) -> Iterator[Alignment]:
    for blobs in zip(*(batch.column(c) for c in _COLUMNS), strict=True):
        yield Alignment(*[np.frombuffer(blob.as_py(), kind).astype(np.int64) for blob, kind in zip(blobs, _TYPES, strict=True)])


def align(spark: SparkSession, documents: DataFrame, files: Tokenizers) -> DataFrame:
    """The stored alignment of every row of ``documents`` (doc_id, text).

    ``row`` numbers the rows. ``a`` and ``b`` are the token ids and ``a_ends`` and ``b_ends``
    the numbers of tokens up to the end of each group, as little-endian integers of 16 and 32 bits.
    The first tokenizer reads a space before the text, which the second adds itself. Null
    and empty texts, and texts that either vocabulary cannot give back, have no tokens.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(files)
        for batch in batches:
            sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0).to_numpy())
            bounds = [0, *(np.flatnonzero(np.diff(sizes // TOGETHER)) + 1), len(batch)]
            for start, end in zip(bounds, bounds[1:], strict=False):
                part = batch.slice(start, end - start)
                found = aligner.align(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"),
                     *[pa.array([getattr(f, c).astype(kind).tobytes() for f in found], pa.binary()) for c, kind in zip(_COLUMNS, _TYPES, strict=True)]],
                    ["row", "doc_id", *_COLUMNS])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return stored(spark, documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        aligned, f"row long, doc_id {kind}, " + ", ".join(f"{c} binary" for c in _COLUMNS)), "alignments")


def link_counts(spark: SparkSession, alignments: DataFrame) -> DataFrame:
    """The stored (pair, n_documents): how many documents link each pair of tokens, ``a << 20 | b``."""
    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, inverse = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
        return pairs, np.bincount(inverse, np.concatenate([n for _, n in parts])).astype(np.int64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for found in _alignments(batch):
                pairs, _ = links(found)
                parts.append((pairs, np.ones(len(pairs), np.int64)))
                size += len(pairs)
                if size >= PENDING:
                    parts = [merged(parts)]
                    size = len(parts[0][0])
                    if size >= PENDING // 2:
                        yield pa.record_batch(list(map(pa.array, parts[0])), ["pair", "n"])
                        parts, size = [], 0
        if parts:
            yield pa.record_batch(list(map(pa.array, merged(parts))), ["pair", "n"])

    return stored(spark, alignments.select(*_COLUMNS).mapInArrow(counted, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n_documents")), "link-counts")


def _written(found: Alignment, names: list[str]) -> str:
    """The groups as text such as ``a1,a2|b1;a3|b2,b3``; ``names`` has every id before each of the three marks."""
    a, b = found.a.copy(), found.b.copy()
    a[found.a_ends - 1] += 1 << 16
    b[found.b_ends - 1] += 2 << 16
    # Each token moves behind the other vocabulary's tokens of earlier groups, or of its own for the second.
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.repeat(np.append(0, found.b_ends[:-1])[:len(found.a_ends)], np.diff(found.a_ends, prepend=0))] = a
    order[np.arange(len(b)) + np.repeat(found.a_ends, np.diff(found.b_ends, prepend=0))] = b
    return "".join(map(names.__getitem__, order.tolist()))[:-1]


def summaries(spark: SparkSession, alignments: DataFrame) -> DataFrame:
    """Sizes, strength of the links and a hash of the groups of every row of ``alignments``.

    A link counts as many documents as hold its pair. ``count_sum`` adds that up over a
    document's ``n_links``; ``n_best`` are those that no other partner of their first token
    beats. ``groups_sha256`` hashes the groups' ids written like ``a1,a2|b1;a3|b2,b3``; it is
    empty without tokens.
    """
    counts = link_counts(spark, alignments)
    best_of = counts.groupBy(F.shiftright("pair", 20).alias("a")).agg(F.max("n_documents").alias("n")).toArrow()  # at most the vocabulary
    best = np.zeros(1 << 20, np.int64)
    best[best_of["a"].to_numpy()] = best_of["n"].to_numpy()
    least = least_count_of_most_frequent(counts, "n_documents", LOCAL_PAIRS)
    local = counts.where(F.col("n_documents") >= least).toArrow()  # at most LOCAL_PAIRS
    order = np.argsort(local["pair"].to_numpy())
    known, n_known = local["pair"].to_numpy()[order], local["n_documents"].to_numpy()[order].astype(np.int32 if least < 2**20 else np.int64)

    def looked_up(pairs: np.ndarray) -> np.ndarray:
        """Documents of each pair; 0 where it is not among the most frequent."""
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        return np.where(known[at] == pairs, n_known[at], 0).astype(np.int64) if len(known) else np.zeros(len(pairs), np.int64)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f"{i}{mark}" for mark in (",", "|", ";") for i in range(1 << 16)]
        for batch in batches:
            sums, digests = [], []
            for found in _alignments(batch):
                pairs, n = links(found)
                counted = looked_up(pairs)
                if least <= 2:  # every other pair is in one document only
                    counted = np.maximum(counted, 1)
                sums.append((len(found.a), len(found.b), len(found.a_ends), n.sum(),
                             n[(counted == best[pairs >> 20]) & (counted > 0)].sum(), (n * counted).sum()))
                digests.append(hashlib.sha256(_written(found, names).encode()).hexdigest() if len(found.a) else "")
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *map(pa.array, np.array(sums, np.int64).reshape(-1, len(SUMS)).T), pa.array(digests, pa.string())],
                ["row", "doc_id", *SUMS, "groups_sha256"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in zip(batch.column("row").to_pylist(), _alignments(batch), strict=True):
                pairs, n = links(found)
                left = looked_up(pairs) == 0
                pairs = pairs[left]
                yield pa.record_batch({"row": pa.array(np.full(len(pairs), row)), "pair": pa.array(pairs), "n": pa.array(n[left]), "best": pa.array(best[pairs >> 20])})

    kind = alignments.schema["doc_id"].dataType.simpleString()
    found = alignments.mapInArrow(summed, f"row long, doc_id {kind}, {', '.join(f'{c} long' for c in SUMS)}, groups_sha256 string")
    if least <= 2:
        return found.drop("row")
    # Each of the other pairs is in fewer than ``least`` documents, so none makes a large group.
    others = (alignments.select("row", *_COLUMNS).mapInArrow(rare, "row long, pair long, n long, best long")
              .join(counts.where(F.col("n_documents") < least), "pair").groupBy("row").agg(
                  F.sum(F.when(F.col("n_documents") == F.col("best"), F.col("n")).otherwise(0)).alias("more_best"),
                  F.sum(F.col("n") * F.col("n_documents")).alias("more_sum")))
    return found.join(others, "row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0)),
    }).drop("row", "more_best", "more_sum")
