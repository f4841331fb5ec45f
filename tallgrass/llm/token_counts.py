"""Count the tokens of each document in flat token files that have no index.

A flat token file is nothing but token ids of a fixed width; an end-of-document
id follows each document. Spark's line reader cuts the files into splits, so many
tasks share a file of any size, in any store that Spark reads. "Lines" are only a
way to get at the bytes: they end at some byte that the separator does not hold.
Chunks of them are searched for separators at once. A split does not know its first
byte's place in the file, nor where tokens begin in it; a prefix scan over the chunks'
sizes tells both, and how far into a document each chunk begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallgrass.llm.storage import stored

#: The line reader drops these bytes at the start of a file (a byte order mark).
DROPPED = b"\xef\xbb\xbf"

CHUNKS = "path string, file_size long, split long, chunk long, bytes long, hits array<long>, counts array<long>, lasts array<long>"


def line_end(separator: bytes) -> str:
    """A character whose byte does not occur in ``separator``."""
    return next(c for c in "\n\t\v\f\r\b\a\x0e\x0f" if ord(c) not in separator)


def find_separators(data: bytes, separator: int, width: int, first: bool) -> np.ndarray:
    """Where the separator's bytes stand in ``data``, at any offset, in order.

    If the data are a file's ``first``, places before 0 say where separators would begin if
    the reader had dropped a byte order mark.
    """
    skipped = len(DROPPED) if first else 0
    data = DROPPED[:skipped] + data
    found = [np.flatnonzero(np.frombuffer(data, f"<u{width}", (len(data) - r) // width, r) == separator) * width + r
             for r in range(min(width, len(data)))]
    places = np.sort(np.concatenate(found)) - skipped
    return places[(places >= 0) | ((places + skipped) % width == 0)]


def separator_chunks(spark: SparkSession, folder: str, separator: int, width: int) -> DataFrame:
    """One row for each chunk of the files below ``folder``: its size and its separators' places.

    Separators are also counted by their place modulo ``width``, with the last place of each kind.
    """
    end = line_end(separator.to_bytes(width, "little"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, before = 0, None
        for batch in batches:
            paths, splits = batch.column("path").dictionary_encode(), batch.column("split").to_numpy()
            changes = np.flatnonzero(np.diff(paths.indices.to_numpy()) | np.diff(splits)) + 1
            rows = []
            for start, stop in zip([0, *changes], [*changes, len(splits)], strict=True):
                if start == stop:
                    continue
                lines = batch.slice(start, stop - start)
                split = (lines.column("path")[0].as_py(), int(splits[start]))
                data = end.encode().join([*lines.column("line").to_pylist(), b""])
                hits = find_separators(data, separator, width, split[1] == 0 and split != before)
                kinds = [hits[hits % width == r] for r in range(width)]
                rows.append({"path": split[0], "file_size": lines.column("file_size")[0].as_py(), "split": split[1], "chunk": chunk,
                             "bytes": len(data), "hits": hits, "counts": [len(k) for k in kinds],
                             "lasts": [int(k[-1]) if len(k) else None for k in kinds]})
                chunk, before = chunk + 1, split
            yield pa.RecordBatch.from_pylist(rows, schema)

    long, longs = pa.int64(), pa.list_(pa.int64())
    schema = pa.schema([("path", pa.string()), ("file_size", long), ("split", long), ("chunk", long), ("bytes", long),
                        ("hits", longs), ("counts", longs), ("lasts", longs)])
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", end).text(folder)
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("file_size"),
                        F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("line")).mapInArrow(search, CHUNKS)


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2) -> DataFrame:
    """(file, document, start, n_tokens, complete) of every document in the token files below ``folder``.

    Tokens are little-endian and ``width`` bytes wide: 2, 4 or 8. ``document`` numbers a
    file's documents from 0 and ``start`` is the place of the first token in the file.
    Separators are not counted. Two separators in a row hold an empty document between
    them. Tokens after the last separator are a document that is not ``complete``. Empty
    files give no rows; a file that ends inside a token is an error.
    """
    if width not in (2, 4, 8):
        raise ValueError(f"tokens of {width} bytes are not supported")
    chunks = stored(spark, separator_chunks(spark, folder, separator, width), "token-chunks")
    file = Window.partitionBy("path")
    before = file.orderBy("split", "chunk").rowsBetween(Window.unboundedPreceding, -1)

    # Only sizes and counts pass through the scan; the separators' places stay where they are.
    dropped = F.when(F.sum("bytes").over(file) < F.col("file_size"), len(DROPPED)).otherwise(0)
    placed = chunks.drop("hits").withColumn("base", F.coalesce(F.sum("bytes").over(before), F.lit(0)) + dropped)
    kind = F.pmod(-F.col("base"), F.lit(width)).cast("int")
    counted = placed.select("path", "split", "chunk", "base", F.get("counts", kind).alias("n"),
                            ((F.col("base") + F.get("lasts", kind)) / width).cast("long").alias("last"))
    scanned = counted.select(
        "path", "split", "chunk", "base", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("begin"),
        F.lead("chunk").over(file.orderBy("split", "chunk")).isNull().alias("closing"))

    def place(hit: Column) -> Column:
        return F.col("base") + hit

    ends = F.transform(F.filter("hits", lambda h: place(h) % width == 0), lambda h: (place(h) / width).cast("long"))
    found = chunks.select("path", "split", "chunk", "hits", "file_size").join(scanned, ["path", "split", "chunk"]).withColumn("ends", ends)
    size = F.when(F.col("file_size") % width == 0, (F.col("file_size") / width).cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("the file ends inside a token: "), F.col("path"))).cast("long"))
    rest = F.coalesce(F.try_element_at("ends", F.lit(-1)) + 1, F.col("begin"))
    is_open = F.col("closing") & (rest < size)
    each = found.select("path", "begin", "earlier", "ends", is_open.alias("open"),
                        F.posexplode(F.when(is_open, F.array_append("ends", size)).otherwise(F.col("ends"))).alias("nth", "end"))
    start = F.when(F.col("nth") == 0, F.col("begin")).otherwise(F.get("ends", F.col("nth") - 1) + 1)
    return each.select(F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("earlier") + F.col("nth")).alias("document"),
                       start.alias("start"), (F.col("end") - start).alias("n_tokens"),
                       (~F.col("open") | (F.col("nth") < F.size("ends"))).alias("complete"))
