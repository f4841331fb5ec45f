"""Shuffle a corpus into shards: an external shuffle in two passes.

Pass one scatters the records uniformly into buckets small enough for memory,
by seeded hashes. Pass two reads one bucket at a time, permutes it with a
Fisher-Yates shuffle and writes it. The concatenated buckets of a shard are a
uniform random order of its records, whatever their order was before.

The shard of a record depends only on its key and the number of shards
(rendezvous hashing): it is the shard with the highest seeded hash of the key.
With one more shard, a record either stays or moves to the new shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallgrass.llm.storage import broadcast_up_to, unused_name
from tallgrass.session import run_folder

#: Bytes of records that one task permutes in memory.
BUCKET_BYTES = 16 << 20
#: Bucket offsets are broadcast up to this many buckets (about 32 MB).
BROADCAST_BUCKETS = 1_000_000


def shard_of(key: Column, n_shards: int, seed: int = 0) -> Column:
    """Shard (0 to ``n_shards`` - 1) of a key; a null key has a shard like any other."""
    weights = F.array(*[F.xxhash64(key, F.lit(seed), F.lit(shard)) for shard in range(n_shards)])
    return (F.array_position(weights, F.array_max(weights)) - 1).cast("int")


def shuffle_into_shards(spark: SparkSession, records: DataFrame, key: str, size: Column, n_shards: int,
                        seed: int = 0, bucket_bytes: int = BUCKET_BYTES, folder: str | None = None) -> DataFrame:
    """Write ``records`` in random order into ``n_shards`` shards and return the stored records.

    Every record is written once with all its columns, under ``folder/shard=N``
    (by default a fresh folder under the shared checkpoint folder). Added columns:
    ``shard`` and ``slot``, the record's place in its shard, from 0 without gaps.
    They replace input columns of the same names. ``size`` gives a record's bytes
    (null counts as 0). Repeated records are scattered like others, since the
    bucket hashes a record's place in the input and not its content. An empty
    table gives an empty result.
    """
    records = records.drop("shard", "slot")
    columns = records.columns
    bucket_of, place_of, before_of = (unused_name(records, name) for name in ("bucket", "place", "before"))
    keyed = records.select(
        F.struct(*[records[c] for c in columns]).alias("record"),
        shard_of(records[key], n_shards, seed).alias("shard"),
        F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)).alias("scatter"),
    )
    largest = (records.groupBy(shard_of(records[key], n_shards, seed)).agg(F.sum(size).alias("bytes"))
               .agg(F.max("bytes")).first()[0])
    per_shard = max(1, math.ceil((largest or 0) / bucket_bytes))
    n_buckets = n_shards * per_shard
    bucket = F.col("shard") * per_shard + F.pmod("scatter", F.lit(per_shard)).cast("int")
    permuted = (
        keyed.select("record", bucket.alias("bucket"))
        .repartition(n_buckets, "bucket")
        .groupBy("bucket").agg(F.collect_list("record").alias("records"))
        .select("bucket", F.posexplode(F.shuffle("records", F.lit(seed))).alias("place", "record"))
        .select(F.col("record.*"), F.col("bucket").alias(bucket_of), F.col("place").alias(place_of),
                F.floor(F.col("bucket") / per_shard).cast("int").alias("shard"))
    )
    folder = folder or run_folder(spark, "shards")
    permuted.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    written = spark.read.schema(permuted.schema).parquet(folder)
    before = Window.partitionBy("shard").orderBy(bucket_of).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (written.groupBy("shard", bucket_of).count()
               .select(bucket_of, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(before_of)))
    return (written.join(broadcast_up_to(offsets, BROADCAST_BUCKETS), bucket_of)
            .select(*columns, "shard", (F.col(before_of) + F.col(place_of)).alias("slot")))
