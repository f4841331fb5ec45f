"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes the documents that the one before has kept, and its result is
written before the next one reads it:

1. drop documents that the quality classifier rejects;
2. keep one document of each class of near duplicates;
3. drop documents that hold passages of the benchmark;
4. mask secrets in the texts;
5. pack the documents into sequences of tokens.

A null text counts as an empty one. Repeated rows are near duplicates of each other, so
one of them stays. Documents may have more columns, whatever their names. Without
documents every stage gives no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrass.llm import decontamination, near_duplicates, packing, quality, secrets
from tallgrass.llm.storage import stored, unused_name
from tallgrass.sources.tables import read_table

#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the folder's labels, does not reject."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    score = unused_name(docs, "score")
    return quality.with_quality(docs, model, score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the least id."""
    return near_duplicates.keep_one(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the folder's benchmark."""
    found = decontamination.find_test_passages(spark, docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.coalesce(F.size("phrases"), F.lit(0)) <= 0).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their text masked and ``n_chars`` brought up to date."""
    masked = secrets.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    kind = docs.schema["n_chars"].dataType
    return masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.char_length("text")).cast(kind))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of sequences of 2048 tokens, with their token ids."""
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack(spark, docs, ranks)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
