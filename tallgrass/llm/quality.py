"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every passage
of the whole text is encoded; a gated attention network, learned from the
document labels alone, weighs the passages; the weighted mean passage is scored.
A document of which a part is junk is thus judged by the parts that matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of a passage, and the features of one: a share for each byte value, and how words repeat.
PASSAGE_BYTES, FEATURES = 800, 256 + 3
HIDDEN, ATTENTION = 32, 16
#: Most labelled documents that a model is fitted on; they are drawn by a hash of their id.
TRAINING_DOCUMENTS = 6000
#: Most UTF-8 bytes of text in that sample.
TRAINING_BYTES = 64_000_000
#: Parts of a long text are encoded one after another, to bound memory.
BLOCK_PASSAGES = 4096


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features for each passage of a text; an empty or null text has one empty passage."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return np.zeros((1, FEATURES), np.float32)
    block = BLOCK_PASSAGES * PASSAGE_BYTES
    return np.concatenate([_encode(data[at:at + block]) for at in range(0, len(data), block)])


def _encode(data: np.ndarray) -> np.ndarray:
    n = -(-len(data) // PASSAGE_BYTES)
    passage = np.arange(len(data)) // PASSAGE_BYTES
    counts = np.bincount(passage * 256 + data, minlength=n * 256).reshape(n, 256)
    shares = np.sqrt(counts / counts.sum(axis=1, keepdims=True))
    # Words end at white space; a word is known by the sum of its scrambled bytes.
    space = np.flatnonzero(data <= 32)
    starts = np.concatenate([[0], space + 1])
    starts = starts[starts < len(data)]
    scrambled = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    scrambled ^= scrambled >> np.uint64(29)
    words = np.add.reduceat(scrambled * scrambled, starts)
    of = starts // PASSAGE_BYTES
    n_words = np.maximum(np.bincount(of, minlength=n), 1)
    again = np.bincount(of[1:], words[1:] == words[:-1], minlength=n) / n_words
    order = np.lexsort((words, of))
    words, sorted_of = words[order], of[order]
    new = np.concatenate([[True], (sorted_of[1:] != sorted_of[:-1]) | (words[1:] != words[:-1])])
    distinct = np.bincount(sorted_of[new], minlength=n) / n_words
    return np.column_stack([shares, again, distinct, np.log1p(n_words) / 8]).astype(np.float32)


@dataclass
class Model:
    """Weights of the passage encoder, the gated attention and the document score."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Scores of the documents whose passages begin at ``starts``, and the values between."""
        w = self.weights
        x = (passages - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        v, u = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        logits = (v * u) @ w["attend"]
        sizes = np.diff(np.append(starts, len(x)))
        e = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(h * a[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score_bias"], -30, 30)))
        return score, {"x": x, "h": h, "v": v, "u": u, "a": a, "z": z, "sizes": sizes}

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        w = self.weights
        score, m = self.forward(passages, starts)
        d_score = (score - labels) / len(labels)
        d_z = np.repeat(d_score[:, None] * w["score"], m["sizes"], axis=0)
        d_a = (d_z * m["h"]).sum(axis=1)
        d_logits = m["a"] * (d_a - np.repeat(np.add.reduceat(m["a"] * d_a, starts), m["sizes"]))
        d_v = d_logits[:, None] * w["attend"] * m["u"] * (1 - m["v"] ** 2)
        d_u = d_logits[:, None] * w["attend"] * m["v"] * m["u"] * (1 - m["u"])
        d_h = (d_z * m["a"][:, None] + d_v @ w["value"].T + d_u @ w["gate"].T) * (1 - m["h"] ** 2)
        return {"encode": m["x"].T @ d_h, "encode_bias": d_h.sum(axis=0), "value": m["h"].T @ d_v, "gate": m["h"].T @ d_u,
                "attend": (m["v"] * m["u"]).T @ d_logits, "score": m["z"].T @ d_score, "score_bias": d_score.sum()}


def train(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.003,
          decay: float = 1e-4, seed: int = 0) -> Model:
    """Fit a model by Adam on bags of encoded passages and their labels (0 or 1).

    Without any labelled documents every text scores 0.5.
    """
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "value": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
              "attend": (ATTENTION,), "score": (HIDDEN,), "score_bias": ()}
    weights = {k: np.float32(rng.standard_normal(s) / np.sqrt(s[0])) if len(s) > 1 or k == "attend" else np.zeros(s, np.float32)
               for k, s in shapes.items()}
    if not bags:
        return Model(weights, np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32))
    every = np.concatenate(bags)
    model = Model(weights, every.mean(axis=0), every.std(axis=0) + np.float32(0.01))
    first = {k: np.zeros(s) for k, s in shapes.items()}
    second = {k: np.zeros(s) for k, s in shapes.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            starts = np.cumsum([0, *[len(bags[i]) for i in chosen[:-1]]])
            step += 1
            for k, g in model.gradients(np.concatenate([bags[i] for i in chosen]), starts, labels[chosen]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                weights[k] = np.float32(weights[k] - rate * (move + decay * weights[k]))
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in five, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS,
        max_bytes: int = TRAINING_BYTES) -> Model:
    """Fit a model on at most ``max_documents`` labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is unlabelled).
    The passages of whole texts are encoded by the tasks; the driver gets numbers
    only, less than a byte for each byte of text. A text that would bring the
    sample over ``max_bytes`` is passed over. Repeated rows count once; null
    texts count as empty.
    """
    chosen = (labels.select("doc_id", F.col("quality").cast("double").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    labelled = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(F.broadcast(chosen), "doc_id")
    sizes = (labelled.groupBy("doc_id", "text_hash").agg(F.max(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "text_hash").limit(max_documents).collect())
    sample, total = [], 0
    for doc_id, text_hash, size in sizes:
        if total + size <= max_bytes:
            sample.append((doc_id, text_hash))
            total += size
    kind = documents.schema["doc_id"].dataType.simpleString()
    kept = documents.sparkSession.createDataFrame(sample, f"doc_id {kind}, text_hash long")
    sample = labelled.join(F.broadcast(kept), ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [encode_passages(text).astype(np.float16).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(bags, pa.binary())],
                                             ["doc_id", "label", "bag"])

    found = sample.select("doc_id", "label", "text").mapInArrow(encoded, f"doc_id {kind}, label double, bag binary").toArrow().sort_by(
        [("doc_id", "ascending"), ("bag", "ascending")])
    bags = [np.frombuffer(b, np.float16).reshape(-1, FEATURES).astype(np.float32) for b in found["bag"].to_pylist()]
    return train(bags, found["label"].to_numpy())


def with_quality(documents: DataFrame, model: Model, score: str = "score") -> DataFrame:
    """``documents`` with the quality score of every whole text, 0 to 1; a column of that name is replaced."""
    source = documents.drop(score)
    schema = T.StructType([*source.schema.fields, T.StructField(score, T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores = [float(model.forward(encode_passages(text), np.array([0]))[0][0]) for text in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, score])

    return source.mapInArrow(scored, schema)
