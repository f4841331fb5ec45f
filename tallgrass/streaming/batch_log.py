"""An idempotent, append-only sink for streaming updates.

Each micro-batch writes its rows to a new folder
``<root>/batch_id=<n>/attempt=<version>``. A batch replayed after a failure
writes another attempt instead of deleting the first; readers use only the
latest attempt of each batch, so a replay replaces and never adds. The
current value of a key is its row in the greatest batch id that holds the key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.sources.lake import new_version, write_dataset

BATCH_ID = "batch_id"
ATTEMPT = "attempt"


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one attempt of a micro-batch's rows; returns its folder."""
    folder = f"{root.rstrip('/')}/{BATCH_ID}={batch_id}/{ATTEMPT}={new_version()}"
    write_dataset(df, folder)
    return folder


def read_log(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows of the latest attempt of every batch, with their ``batch_id``.

    An empty frame of ``schema`` when nothing was logged yet.
    """
    try:
        logged = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/{BATCH_ID}=*/{ATTEMPT}=*")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH_ID} int")
    # One row per attempt folder: few rows, whatever the data volume. Without the broadcast
    # all rows of a batch, which share one key, could be sent to a single task.
    attempts = logged.select(BATCH_ID, ATTEMPT).distinct()
    latest = attempts.groupBy(BATCH_ID).agg(F.max(ATTEMPT).alias(ATTEMPT))
    return logged.join(F.broadcast(latest), [BATCH_ID, ATTEMPT], "left_semi").drop(ATTEMPT)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the greatest batch that wrote the key."""
    last = log.groupBy(*keys).agg(F.max(BATCH_ID).alias(BATCH_ID))
    return log.join(last, [*keys, BATCH_ID], "left_semi").drop(BATCH_ID)
