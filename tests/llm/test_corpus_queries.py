"""The corpus queries and the pipeline on a small folder of tables, against plain Python. All rows are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallgrass.llm import queries

ITEMS = [(1, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi"), (2, "short Item"), (3, None), (10, "...")]
KEYS = 'password = "hunter22x" AKIA' + "A1" * 9 + " " + "0af" * 9 + " Token:short api_key=abc/def+ghi=="
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéfgh", k=rng.randint(2, 8))) for _ in range(n))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    some = {i: prose(i, 20 + 15 * i) for i in range(30)}
    return some | {30: None, 31: "", 32: some[3], 33: some[3], 34: f"x {ITEMS[0][1].upper()} y short, item", 35: f"É {KEYS}\n{KEYS}", 36: prose(9, 6000)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": ([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": (ITEMS, "item_id long, text string"),
        "labels": ([(i, i % 2, 0) for i in range(30)], "doc_id long, quality int, toxic int"),
        "pages": ([(i, url, "<p>x") for i, url in enumerate(URLS)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


URLS = [None, "no scheme", "http://A.Example.NET/en/x?q=/de/#f", "https://example.net?x", "http://example.com/de/1", "http://my.org/fr/", "http://myexample.com/de/",
        "ftp://net/", "http://fr.org/en", *[f"http://a{i}.net/p{i}" for i in range(20)], *[f"http://b{i}.org/fr/{i}" for i in range(20)]]


def test_benchmark_passages(spark, folder, texts):
    found = {r.doc_id: r for r in queries.benchmark_passages(spark, folder).collect()}
    assert found.keys() == texts.keys()
    assert (found[34].n_words, found[34].n_hit, found[34].n_items, found[34].items_sha256) == (18, 16, 2, sha("1,2"))
    assert all(not r.contaminated and r.n_hit == 0 and r.items_sha256 == sha("") for i, r in found.items() if i != 34)


def test_document_secrets(spark, folder, texts):
    patterns = {"assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    for r in queries.document_secrets(spark, folder).collect():
        spans = [(m.start(), kind, m.end()) for kind, pattern in patterns.items() for m in re.finditer(pattern, texts[r.doc_id] or "")
                 if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]]
        spans.sort(key=lambda s: (s[0], list(patterns).index(s[1])))
        assert r.base_sha256 == sha(",".join(f"{kind}:{start}:{end}" for start, kind, end in spans))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == kind for s in spans) for kind in patterns)


def test_packed_documents(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, offsets = {}, {}
    for r in queries.packed_documents(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        offsets.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        ids, at = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    for sequence in offsets.values():
        ends = np.cumsum([length for _, length in sorted(sequence)])
        assert [offset for offset, _ in sorted(sequence)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_document_quality(spark, folder, texts):
    found = queries.document_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_judged_urls(spark, folder):
    for r in queries.judged_urls(spark, folder).collect():
        _, scheme, rest = (URLS[r.page_id] or "").partition("://")
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        fitting = [(len(h + p), h + p, verdict) for h, p, verdict in RULES if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host.lower(), path, max(fitting)[1] if fitting else None)
        assert r.verdict == max(fitting)[2] if fitting else r.verdict in ("allow", "block")


def test_sharded_documents(spark, folder, texts):
    found, slots = queries.sharded_documents(spark, folder).collect(), {}
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data)) and r.grown_shard in (r.shard, 24) and 0 <= r.shard < 24
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_document_fingerprints(spark, folder, texts):
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    order = sorted(texts, reverse=True)
    for doc_id, following in zip(order, order[1:] + order[:1], strict=True):
        text, other, r = texts[doc_id] or "", texts[following] or "", found[doc_id]
        half = len(text) // 2
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(text[:len(text) - half] + other[:half]))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert found[3].fingerprint == found[32].fingerprint == found[33].fingerprint


def test_near_duplicate_documents(spark, folder, texts):
    found = {r.doc_id: (r.class_id, r.n_links) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert found == {i: (i, 0) for i in texts} | {i: (3, 2) for i in (3, 32, 33)} | {30: (30, 1), 31: (30, 1)}


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_pipeline_stages_take_odd_rows(spark, folder, stage):
    """Null ids and texts, repeated rows and columns that an operator might add itself; then no rows at all."""
    run = dict(corpus_pipeline.STAGES)[stage]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra = docs.where("doc_id < 5").withColumn("doc_id", F.when(F.col("doc_id") > 1, F.col("doc_id")))
    odd = docs.unionByName(extra).withColumns({c: F.lit(c) for c in ("_quality", "_text_hash", "score", "phrases", "row", "shard", "secrets")})
    kept = run(spark, odd, folder)
    if stage == "packing":
        assert kept.agg(F.count_distinct(F.coalesce("doc_id", F.lit(-1)))).first()[0] == docs.count() + 1
    else:
        assert kept.columns == odd.columns and kept.where("_quality <> '_quality' OR score <> 'score'").isEmpty()
    if stage == "secret scans":
        assert kept.count() == odd.count() and kept.where("text like '%hunter22x%'").isEmpty()
    if stage == "benchmark decontamination":
        assert kept.count() == odd.count() - 1
    if stage == "n-gram Jaccard join":
        assert kept.count() == docs.count() - 3
    assert run(spark, odd.limit(0), folder).count() == 0


def test_pipeline_packs_what_the_stages_keep(spark, folder):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept and 34 not in kept and len(kept & {3, 32, 33}) <= 1
