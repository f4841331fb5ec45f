"""Fingerprints that stay alike when a text is edited: context-triggered piecewise hashing.

A rolling hash over the last few bytes decides where a text is cut, so an edit
moves only the cuts near it. Each piece gives one character of the signature.
A text that repeats itself may have its cuts everywhere or nowhere: too many make
the block size grow, and long stretches without any are cut at their greatest hashes.
The block size (the mean piece length) follows the text's length; a fingerprint
holds the signatures for its block size and for twice that, so that texts of
somewhat different lengths still compare. Likeness is one minus the edit
distance of two signatures at a common block size, as a share of their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
#: Bytes the rolling hash looks back on, the smallest block size, and the wanted signature length.
CONTEXT, MIN_BLOCK, LENGTH = 7, 3, 64
#: Signatures without a common run of this many characters are unrelated.
COMMON_RUN = 7
#: The block size grows until a signature has at most so many pieces. Pieces of more than LONG blocks are cut further.
MOST_PIECES, LONG = 2 * LENGTH, 8
#: Rows of one step in Python, which bounds the copies of texts held at once.
STEP_ROWS = 256


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 32-bit values, so that every output bit depends on every input bit."""
    x = (x ^ x >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    x = (x ^ x >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return x ^ x >> np.uint32(16)


def fingerprint(text: str | None) -> str:
    """``block:signature:signature`` of a whole text; a null or empty text gives ``3::``."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    if not len(data):
        return f"{MIN_BLOCK}::"
    rolling, factor = data + np.uint32(1), 1
    for back in range(1, CONTEXT):
        factor = factor * 0x01000193 % 2**32
        rolling[back:] += (data[:-back] + np.uint32(1)) * np.uint32(factor)
    rolling = _mixed(rolling)
    block = MIN_BLOCK
    while block * LENGTH < len(data):
        block *= 2
    # Cuts for a block size are also cuts for half of it, so one search finds all.
    cuts = np.flatnonzero(rolling % np.uint32(MIN_BLOCK) == MIN_BLOCK - 1)
    values = rolling[cuts] + np.uint32(1)
    starts = _starts(rolling, cuts, values, block)
    while len(starts) > MOST_PIECES:
        block *= 2
        starts = _starts(rolling, cuts, values, block)
    while block > MIN_BLOCK and len(starts) <= LENGTH // 2:
        finer = _starts(rolling, cuts, values, block // 2)
        if len(finer) > MOST_PIECES:
            break
        block, starts = block // 2, finer
    return f"{block}:{_signature(rolling, starts)}:{_signature(rolling, _starts(rolling, cuts, values, 2 * block))}"


def _starts(rolling: np.ndarray, cuts: np.ndarray, values: np.ndarray, block: int) -> np.ndarray:
    """Where the pieces for ``block`` begin; ``values`` are the hashes at the ``cuts`` plus one."""
    starts = np.concatenate([[0], cuts[values & np.uint32(block // MIN_BLOCK - 1) == 0] + 1])
    starts = starts[starts < len(rolling)]
    ends = np.append(starts[1:], len(rolling))
    more = []
    for i in np.flatnonzero(ends - starts > LONG * block):
        at, end = int(starts[i]), int(ends[i])
        while end - at > 2 * block:
            at += block + int(np.argmax(rolling[at + block - 1:at + 2 * block - 1]))
            more.append(at)
    return np.sort(np.concatenate([starts, more]).astype(np.int64)) if more else starts


def _signature(rolling: np.ndarray, starts: np.ndarray) -> str:
    """One character for each piece. Equal pieces in a row differ by their place, or many repetitive texts would look alike."""
    pieces = np.add.reduceat(rolling, starts, dtype=np.uint32)
    places = np.arange(len(pieces))
    first = np.maximum.accumulate(np.where(np.append(True, pieces[1:] != pieces[:-1]), places, 0))
    pieces += ((places - first) % (COMMON_RUN + 1)).astype(np.uint32) * np.uint32(0x9E3779B9)
    return ALPHABET[_mixed(pieces) & np.uint32(63)].tobytes().decode()


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints, 0 (unrelated) to 1 (equal)."""
    if a == b:
        return 1.0
    (block_a, *of_a), (block_b, *of_b) = a.split(":"), b.split(":")
    by_block = dict(zip((int(block_a), 2 * int(block_a)), of_a, strict=True))
    pairs = [(by_block[size], sig) for size, sig in zip((int(block_b), 2 * int(block_b)), of_b, strict=True) if size in by_block]
    return max((_signature_likeness(x, y) for x, y in pairs), default=0.0)


def _signature_likeness(x: str, y: str) -> float:
    run = min(COMMON_RUN, len(x), len(y))
    if not run or not any(x[i:i + run] in y for i in range(len(x) - run + 1)):
        return 0.0
    # Longest common subsequence, a bit for each character of x (Hyyro, 2004).
    places: dict[str, int] = {}
    for i, char in enumerate(x):
        places[char] = places.get(char, 0) | 1 << i
    full = (1 << len(x)) - 1
    row = full
    for char in y:
        hit = row & places.get(char, 0)
        row = (row + hit | row - hit) & full
    common = len(x) - row.bit_count()
    distance = len(x) + len(y) - 2 * common  # insertions and deletions
    return 1 - distance / (len(x) + len(y))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, STEP_ROWS):
            yield batch.slice(i, STEP_ROWS)


def with_next(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document with the one after it in descending order of id.

    The last document is followed by the first. Documents without an id come last;
    those that share an id are ordered by a hash of their text. The documents are
    cut into ranges of ids, and each range also gets the document that follows it,
    so that no task needs more than its own range.
    """
    rows = documents.select("doc_id", "text").withColumn("tie", F.xxhash64("text"))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n_parts for i in range(1, n_parts)]
    bounds = sorted(set(rows.approxQuantile("doc_id", shares, 0.1 / n_parts) if shares else []), reverse=True)
    lower = F.array(*[F.lit(bound) for bound in bounds]).cast("array<double>")
    part = F.when(F.col("doc_id").isNull(), len(bounds)).otherwise(F.size(F.filter(lower, lambda b: F.col("doc_id") < b)))
    rows = rows.withColumn("part", part.cast("int"))
    first = (rows.groupBy("part").agg(F.max(F.struct(F.col("doc_id").isNotNull().alias("has_id"), "doc_id", "tie")).alias("first"))
             .orderBy("part").collect())
    # One row for each range: the document that follows range i is the first of the next range.
    follows = [(first[i - 1]["part"], r["first"]["doc_id"], r["first"]["tie"]) for i, r in enumerate(first)]
    kind = documents.schema["doc_id"].dataType.simpleString()
    follows = spark.createDataFrame(follows, f"next_part int, next_id {kind}, next_tie long")
    extra = (rows.join(F.broadcast(follows), rows["doc_id"].eqNullSafe(F.col("next_id")) & (rows["tie"] == F.col("next_tie")))
             .select("doc_id", "text", "tie", F.col("next_part").alias("part")).dropDuplicates(["part"]))
    both = rows.withColumn("extra", F.lit(False)).unionByName(extra.withColumn("extra", F.lit(True)))
    ordered = (both.repartition(n_parts, "part")
               .sortWithinPartitions("part", "extra", F.col("doc_id").desc_nulls_last(), F.col("tie").desc()))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in _steps(batches):
            ids, texts, extras = (batch.column(c).to_pylist() for c in ("doc_id", "text", "extra"))
            out = []
            for doc_id, text, is_extra in zip(ids, texts, extras, strict=True):
                if waiting:
                    out.append((*waiting, text))
                waiting = None if is_extra else (doc_id, text)
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (batch.schema.field("doc_id").type, pa.string(), pa.string()), strict=True)],
                    ["doc_id", "text", "next_text"])

    return ordered.select("doc_id", "text", "extra").mapInArrow(pair, f"doc_id {kind}, text string, next_text string")


def half_replaced(text: str | None, following: str | None) -> str:
    """``text`` with its second half (rounded down) replaced by the beginning of ``following``."""
    text, half = text or "", len(text or "") // 2
    return text[:len(text) - half] + (following or "")[:half]


def compare_with_edits(pairs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of its half-replaced version and of the next text, and their likeness.

    From (doc_id, text, next_text) to (doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next). Null texts count as empty.
    """
    kind = pairs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the next text of one row is the text of the row after it
        for batch in _steps(batches):
            rows = []
            for text, following in zip(batch.column("text").to_pylist(), batch.column("next_text").to_pylist(), strict=True):
                own = last[1] if last and last[0] == text else fingerprint(text)
                last = following, fingerprint(following)
                edited = half_replaced(text, following)
                changed = fingerprint(edited)
                rows.append((len(text or ""), hashlib.sha256(edited.encode()).hexdigest(), own, changed,
                             likeness(own, changed), likeness(own, last[1])))
            names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            columns = zip(*rows, strict=True)
            kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], ["doc_id", *names])

    return pairs.mapInArrow(compare, schema)
