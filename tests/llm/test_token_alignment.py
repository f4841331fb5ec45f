"""Aligned tokens of two vocabularies against a plain walk over their byte ranges. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallgrass.llm import queries, token_alignment

LETTERS = "abcdefghijklmnopqrstuvwxyzäöüßéç"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Null, empty and long texts, runs of blanks, marks that look like special tokens, and characters of many scripts."""
    rng = random.Random(2)
    words = ["".join(rng.choices(LETTERS, k=rng.randint(1, 12))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.choice([3, 50, 400]))) for _ in range(30)]
    return [None, "", " ", "a", "a  b   c\n\n\td", " " * 3000, "<|endoftext|> and <s> </s> <unk>", "日本語 текст 🙂 ▁ x", "日本語 текст 🙂 ﬁ Ⅷ", "x" * 20_000,
            "\x00\x01", "0123456789" * 40, *prose, prose[0], prose[0], " ".join(prose)]


def plain(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # How byte-level vocabularies write bytes: printable ones as they are, the others from 256 up.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    aligned = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            aligned.append([])
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes)]
        cuts, groups, start = sorted(set(ends[0]) & set(ends[1])), [], (0, 0)
        for cut in cuts:
            end = ends[0].index(cut) + 1, ends[1].index(cut) + 1
            groups.append((a[start[0]:end[0]], b[start[1]:end[1]]))
            start = end
        aligned.append(groups)
    held = [Counter() for _ in aligned]
    for counter, groups in zip(held, aligned, strict=True):
        for a, b in groups:
            for (x, n), (y, m) in ((p, q) for p in Counter(a).items() for q in Counter(b).items()):
                counter[x, y] += n * m
    count = Counter(pair for counter in held for pair in counter)
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return [(i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
             sum(n for pair, n in links.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in links.items()),
             hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups).encode()).hexdigest() if groups else "")
            for i, (groups, links) in enumerate(zip(aligned, held, strict=True))]


@pytest.mark.parametrize("local_pairs", [1 << 21, 50, 0])
def test_alignments_equal_a_plain_walk(spark, texts, local_pairs, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_alignment, "LOCAL_PAIRS", local_pairs)
    rows = [(i, text, "a", "b") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, row string, a string").repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    found = queries.aligned_tokens(spark, scratch_dir)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == plain(texts)


def test_no_documents_give_no_rows(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert queries.aligned_tokens(spark, scratch_dir).count() == 0
