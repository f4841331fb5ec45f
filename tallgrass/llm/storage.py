"""Stored intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.session import run_folder


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a reread, not a recomputation, and a table that is used twice
    is computed once.
    """
    folder = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows; else leave the join to Spark.

    Counting stops at the bound. Use it on stored tables of narrow rows, so that
    the row bound also bounds the bytes.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def broadcast_within(df: DataFrame, max_bytes: int = 64_000_000) -> DataFrame:
    """Mark ``df`` for broadcast if its values, written as text, take at most ``max_bytes``; else leave the join to Spark.

    Use it on stored tables whose rows may be wide.
    """
    size = df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
