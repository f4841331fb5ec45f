"""Pack documents into training sequences so that neighbours in a sequence are alike.

Each document's token counts are a long sparse vector. A seeded random matrix
projects it to a few dimensions, and the cell of its direction on a Hilbert curve
through that space is its key: documents with like words get near keys, whatever
their length. The
documents are range-sorted by key, laid end to end and cut every ``length``
tokens, so only the very last sequence has padding.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.llm.storage import broadcast_up_to, stored

# How the vocabulary splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
# White space as the pattern sees it, and the length from which a run of it is handled apart.
BLANKS, LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"), 100_000
DIMENSIONS, BITS = 4, 15


def read_ranks(path: str) -> bytes:
    """The rank file of a byte-level vocabulary: a line for each token, its bytes in base 64 and its id."""
    with open(path, "rb") as file:
        return file.read()


class Tokenizer:
    """The tokenizer of a rank file; the id after the last token stands for the end-of-text mark."""

    def __init__(self, ranks: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines())}
        self.by_word = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def by_blank(self) -> tiktoken.Encoding:
        """Takes any run of white space as one piece."""
        return tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def encode_words(self, text: str) -> list[int]:
        """Token ids of a text without end-of-text marks.

        The splitting pattern must step back from the end of a run of white space,
        and fails on runs of about a million characters. Such runs are cut out where
        the pattern would cut them: before the last character, which goes with what
        follows.
        """
        if len(text) < LONG_BLANK:
            return self.by_word.encode_ordinary(text)
        ids, at = [], 0
        for run in BLANKS.finditer(text):
            if run.end() - run.start() >= LONG_BLANK:
                end = run.end() - (run.end() < len(text))
                ids += self.by_word.encode_ordinary(text[at:run.start()]) + self.by_blank.encode_ordinary(text[run.start():end])
                at = end
        return ids + self.by_word.encode_ordinary(text[at:])


def load_encoding(ranks: bytes) -> Tokenizer:
    """The tokenizer of a rank file's content."""
    return Tokenizer(ranks)


def encode(tokenizer: Tokenizer, text: str | None) -> list[int]:
    """Token ids of a text; none for a null or empty text. An end-of-text mark in the text is one token."""
    first, *others = (text or "").split(END_OF_TEXT)
    ids = tokenizer.encode_words(first)
    for part in others:
        ids += [len(tokenizer.ranks), *tokenizer.encode_words(part)]
    return ids


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (unsigned integers below 2**bits).

    Gray-code transform of the transposed coordinates (Skilling, 2004).
    """
    x = cells.astype(np.int64).T.copy()
    for shift in range(bits - 1, 0, -1):
        low = (1 << shift) - 1
        for i in range(len(x)):
            swap = np.where(x[i] >> shift & 1, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] >> shift & 1, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> shift & 1, (1 << shift) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> shift & 1
    return key


def tokenized(spark: SparkSession, documents: DataFrame, ranks: bytes, end_id: int, seed: int = 0) -> DataFrame:
    """The stored token ids of every document: (row, doc_id, ids, n_tokens, curve).

    ``ids`` holds little-endian 16-bit ids and ends with ``end_id``; ``curve`` is
    the Hilbert key and ``row`` numbers the documents, since their ids may repeat.
    """
    def batch_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((1 << 16, DIMENSIONS), dtype=np.float32)
        for batch in batches:
            blobs, cells = [], []
            for text in batch.column("text").to_pylist():
                ids = np.array([*encode(encoding, text), end_id], dtype="<u2")
                blobs.append(ids.tobytes())
                cells.append(directions[ids[:-1]].sum(axis=0, dtype=np.float64))
            sums = np.array(cells)
            # Directions lie between -1 and 1 in every dimension; empty texts have none and go to the middle.
            grid = (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9) + 1) / 2 * ((1 << BITS) - 1)
            lengths = np.array([len(blob) // 2 for blob in blobs])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(blobs, pa.binary()),
                 pa.array(lengths, pa.int32()), pa.array(hilbert_keys(grid), pa.int64())],
                ["row", "doc_id", "ids", "n_tokens", "curve"])

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return stored(spark, numbered.mapInArrow(
        batch_of, f"row long, doc_id {kind}, ids binary, n_tokens int, curve long"), "tokens")


def _laid_out(spark: SparkSession, tokens: DataFrame) -> DataFrame:
    """(row, before): how many tokens come before each document along the curve.

    Each range of the curve counts within itself; the ranges' totals, one row
    for each task, then give where a range starts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = total + np.cumsum(batch.column("n_tokens").to_numpy(), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.full(len(ends), part, np.int32)), pa.array(ends)], ["row", "part", "ends"])
            total = int(ends[-1]) if len(ends) else total

    ranges = stored(spark, tokens.select("row", "n_tokens", "curve").repartitionByRange("curve", "row")
                    .sortWithinPartitions("curve", "row").drop("curve").mapInArrow(count, "row long, part int, ends long"), "ranges")
    totals = ranges.groupBy("part").agg(F.max("ends")).collect()
    starts, total = [], 0
    for part, tokens_in_part in sorted(totals):
        starts.append((part, total))
        total += tokens_in_part
    bases = spark.createDataFrame(starts, "part int, base long")
    return ranges.join(broadcast_up_to(bases, 1_000_000), "part").select("row", (F.col("base") + F.col("ends")).alias("ends"))


def pack(spark: SparkSession, documents: DataFrame, ranks: bytes, length: int = 2048, end_id: int = 1,
         seed: int = 0) -> DataFrame:
    """Pack all ``documents`` (doc_id, text) into sequences of ``length`` tokens along the curve.

    A row for each piece of a document that lies in one sequence: ``doc_id``,
    ``start`` (tokens of the document before the piece), ``ids`` (little-endian
    16-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place
    in its sequence). A document is its tokens and ``end_id``; a null or empty text
    is ``end_id`` alone. Repeated rows are packed each. An empty table gives no rows.
    """
    tokens = tokenized(spark, documents, ranks, end_id, seed)
    placed = tokens.join(_laid_out(spark, tokens), "row")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column("ends").to_numpy()
            sizes = batch.column("n_tokens").to_numpy().astype(np.int64)
            begins = ends - sizes
            pieces = (ends - 1) // length - begins // length + 1
            row = np.repeat(np.arange(len(pieces)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = begins[row] // length + nth
            start = np.maximum(sequence * length, begins[row])
            end = np.minimum((sequence + 1) * length, ends[row])
            blobs = batch.column("ids").to_pylist()
            ids = [blobs[r][2 * a:2 * b] for r, a, b in zip(row, start - begins[row], end - begins[row], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pc.take(batch.column("doc_id"), pa.array(row)), pa.array(start - begins[row]), pa.array(ids, pa.binary()),
                 pa.array(sizes[row]), pa.array(sequence), pa.array(start % length)],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.select("doc_id", "ids", "n_tokens", "ends").mapInArrow(
        cut, f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``length`` and ``ids_crc32`` (of the ids as little-endian 32-bit numbers) in place of ``ids``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(blob, "<u2") for blob in batch.column("ids").to_pylist()]
            kept = [name for name in batch.schema.names if name != "ids"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in kept], pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64())], [*kept, "length", "ids_crc32"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name != "ids")
    return pieces.mapInArrow(digest, f"{kept}, length long, ids_crc32 long")
