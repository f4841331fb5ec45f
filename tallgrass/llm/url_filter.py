"""Judge URLs by rules, and the rest by two character language models.

Rules name hosts and paths to allow or block. The URLs that they decide train a
model of accepted and one of rejected URLs: smoothed Markov models whose order
varies with what the contexts have shown. Any other URL is judged by the
difference of its two log-likelihoods per character, against a threshold that
best separates decided URLs which the models have not seen.

The models are exact counts of character runs, in a table that grows with the URLs.
Tasks hold the most frequent runs in memory; the counts of others are joined to the
URLs that contain them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallgrass.llm.frequency import least_count_of_most_frequent
from tallgrass.llm.storage import stored
from tallgrass.llm.words import LOWER, UPPER

#: Longest context, prior weight, and runs of characters that every task holds in memory (24 bytes each).
ORDER, PRIOR, LOCAL_RUNS = 5, 1.0, 1 << 20
#: Runs that a task counts before it passes them on.
PENDING = 1 << 20
#: Score bins for one unit of log-likelihood per character, when the threshold is chosen.
BINS = 50


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def model_text(url: Column) -> Column:
    """What the models read: the URL after its scheme, with the query, or the raw text without ``://``."""
    host, _ = url_parts(url)
    at = F.locate("://", url)
    return F.when(at > 0, F.concat(host, F.substring(url, at + 3 + F.length(host), F.length(url)))).otherwise(url)


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, as a struct; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character of the texts: hashes of its context and of context plus character, by order; and its text."""
    blobs = [bytes(ORDER) + text.encode() for text in texts]
    data = np.frombuffer(b"".join(blobs), np.uint8).astype(np.uint64)
    sizes = np.array([len(blob) for blob in blobs], np.int64)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    data = np.where((data >= 48) & (data <= 57), np.uint64(48), data)  # numbers differ by length only
    real = np.flatnonzero(place >= ORDER)
    grams, contexts, context = [], [], np.zeros(len(real), np.uint64)
    for order in range(ORDER + 1):
        if order:
            context = (context + data[real - order] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            context ^= context >> np.uint64(31)
        salted = context + np.uint64(order << 9)
        contexts.append(_mixed(salted))
        grams.append(_mixed(salted + data[real] + np.uint64(1)))
    return np.array(contexts), np.array(grams), np.repeat(np.arange(len(texts)), sizes)[real]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (x ^ x >> np.uint64(31)).view(np.int64)


class Counts(NamedTuple):
    """How often runs of characters occur in rejected (row 0) and accepted (row 1) URLs; ``runs`` are ascending."""

    runs: np.ndarray
    n: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> Counts:
        runs = table.column("run").to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table["run"].to_numpy()
        order = np.argsort(runs)
        n = np.array([table[side].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table[side].to_numpy()
                      for side in ("rejected", "accepted")], np.int64).reshape(2, -1)
        return cls(runs[order], n[:, order])

    def look_up(self, runs: np.ndarray) -> np.ndarray:
        """Both counts of each run, 0 where it is not known."""
        if not len(self.runs):
            return np.zeros((2, len(runs)))
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        return np.where(self.runs[at] == runs, self.n[:, at], 0)


def count_runs(spark: SparkSession, urls: DataFrame) -> DataFrame:
    """The stored (run, rejected, accepted): counts over all rows of ``urls`` (text, accepted)."""
    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        runs, inverse = np.unique(np.concatenate([runs for runs, _ in parts]), return_inverse=True)
        n = np.concatenate([n for _, n in parts], axis=1)
        return runs, np.array([np.bincount(inverse, side, len(runs)) for side in n]).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                contexts, grams, of = _runs(part.column("text").to_pylist())
                accepted = np.tile(part.column("accepted").to_numpy(zero_copy_only=False).astype(bool)[of], 2 * (ORDER + 1))
                parts.append(summed([(np.concatenate([contexts, grams]).ravel(), np.array([~accepted, accepted], np.int64))]))
                size += len(parts[-1][0])
                if size >= PENDING:
                    parts = [summed(parts)]
                    size = len(parts[0][0])
                    if size >= PENDING // 2:
                        yield rows(parts[0])
                        parts, size = [], 0
        if parts:
            yield rows(summed(parts))

    def rows(counted: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counted[0]), *map(pa.array, counted[1])], ["run", "rejected", "accepted"])

    return stored(spark, urls.mapInArrow(count, "run long, rejected long, accepted long").groupBy("run").agg(
        F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")), "url-runs")


def likelihood_ratios(texts: list[str], counts: Sequence[Counts]) -> np.ndarray:
    """Log-likelihood of each text as accepted minus as rejected, per character; 0 for an empty text.

    No run is in more than one of ``counts``.
    """
    contexts, grams, of = _runs(texts)
    chance = np.full((2, len(of)), 1 / 256)
    for context, gram in zip(contexts, grams, strict=True):  # an unseen context leaves the shorter one's estimate
        n_gram, n_context = (sum(c.look_up(runs) for c in counts) for runs in (gram, context))
        chance = (n_gram + PRIOR * chance) / (n_context + PRIOR)
    ratio = np.bincount(of, np.log(chance[1]) - np.log(chance[0]), minlength=len(texts))
    return ratio / np.maximum(np.bincount(of, minlength=len(texts)), 1)


def with_ratio(spark: SparkSession, urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``urls`` with the ratio of their column ``text`` as ``ratio``, by the stored ``counts`` of runs."""
    total = F.col("rejected") + F.col("accepted")
    least = least_count_of_most_frequent(counts, total, LOCAL_RUNS)
    local = Counts.of(counts.where(total >= least).toArrow())  # at most LOCAL_RUNS

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                contexts, grams, of = _runs(part.column("text").to_pylist())
                runs = np.concatenate([contexts, grams]).ravel()
                unknown = local.look_up(runs).sum(axis=0) == 0
                row = part.column("row").to_numpy()[np.tile(of, 2 * (ORDER + 1))[unknown]]
                pairs = np.unique(np.array([row, runs[unknown]]), axis=1)
                yield pa.record_batch(list(map(pa.array, pairs)), ["row", "run"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratios = []
            for start in range(0, len(batch), 1024):
                part, known = batch.slice(start, 1024), [local]
                if least > 1:
                    rare = pa.RecordBatch.from_struct_array(part.column("rare").flatten())
                    _, first = np.unique(rare.column("run").to_numpy(zero_copy_only=False), return_index=True)
                    known.append(Counts.of(rare.take(pa.array(first))))
                ratios.append(likelihood_ratios(part.column("text").to_pylist(), known))
            kept = [name for name in batch.schema.names if name != "rare"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(np.concatenate(ratios or [[]]), pa.float64())], [*kept, "ratio"])

    schema = T.StructType([*urls.schema.fields, T.StructField("ratio", T.DoubleType())])
    if least == 1:
        return urls.mapInArrow(score, schema)
    # A run left out of memory occurs fewer than ``least`` times in the counted URLs.
    urls = stored(spark, urls.withColumn("row", F.monotonically_increasing_id()), "urls")
    rare = urls.select("row", "text").mapInArrow(missing, "row long, run long").join(counts.where(total < least), "run").groupBy("row").agg(
        F.collect_list(F.struct("run", "rejected", "accepted")).alias("rare"))
    none = F.expr("CAST(array() AS array<struct<run: bigint, rejected: bigint, accepted: bigint>>)")
    return urls.join(rare, "row", "left").drop("row").withColumn("rare", F.coalesce("rare", none)).mapInArrow(score, schema)


def best_threshold(bins: list[tuple[int, bool, int]]) -> float:
    """The score that best separates the sides, both weighing the same, from (bin, accepted, n) rows."""
    totals = {side: sum(n for _, s, n in bins if s == side) for side in (True, False)}
    if not all(totals.values()):
        return 0.0
    levels = sorted({b for b, _, _ in bins})
    right = 1.0  # with everything accepted, all accepted URLs are right
    choices = [(right, levels[0] / BINS)]
    for level, above in zip(levels, [*levels[1:], levels[-1] + 1], strict=True):
        right += sum(-n / totals[True] if accepted else n / totals[False] for b, accepted, n in bins if b == level)
        choices.append((right, (level + 1 + above) / 2 / BINS))  # the middle of the gap between two levels
    return max(choices)[1]


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every URL.

    Existing columns of these names are replaced. A null URL, or one without
    ``://``, has an empty host and path; an empty text scores 0. Unless the rules
    decide URLs on both sides there is nothing to learn from, and all others are
    allowed. Long URLs are read whole; repeated rows are judged each, and an empty
    table gives no rows.
    """
    address = F.coalesce(pages[url], F.lit(""))
    host, path = url_parts(address)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    # The pages' own columns travel in one struct, so that their names cannot clash with new ones.
    parts = pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"), model_text(address).alias("text"))
    ruled = parts.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    decided = ruled.where("found is not null").select(
        "text", (F.col("found.verdict") == "allow").alias("accepted"))
    unseen = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    counts = count_runs(spark, decided.where(~unseen))
    bins = (with_ratio(spark, decided.where(unseen), counts).groupBy(F.floor(F.col("ratio") * BINS).cast("int").alias("bin"), "accepted")
            .count().collect())
    threshold = best_threshold([tuple(row) for row in bins])
    learned = counts.agg(F.max("rejected") > 0, F.max("accepted") > 0).first() == (True, True)
    judged = with_ratio(spark, ruled, counts)
    by_model = F.when(F.lit(not learned) | (F.col("ratio") >= threshold), "allow").otherwise("block")
    return judged.select("page.*", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", by_model).alias("verdict"))
