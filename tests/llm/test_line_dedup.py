"""Shared lines dropped by the perfect hash, against plain Python. All texts are made up."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallgrass.llm import line_dedup

NOTICE, OTHER = "This notice stands below every single article here.", "Ärger über die Zeile, die überall und immer wieder steht"


def expected(rows: list[tuple[int | None, str | None]], min_documents: int) -> list[tuple]:
    def keys(text: str | None) -> list[str]:
        return [re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r")) for line in (text or "").split("\n")]

    holders = defaultdict(set)
    for doc_id, text in rows:
        for key in keys(text):
            holders[key].add(-1 if doc_id is None else doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys(text), strict=True) if len(key) < 40 or len(holders[key]) < min_documents
                or max(holders[key]) == (-1 if doc_id is None else doc_id)]
        result.append((doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Repeated, null and huge texts, repeated and missing ids, lines that differ in case, blanks or one letter."""
    some = [(i, f"Text {i}\n{NOTICE}\n\n  {NOTICE.upper()}\t\n{OTHER if i % 3 else OTHER.upper()}\nend\r") for i in range(12)]
    many = [(100 + i, "\n".join(f"A longer line that several documents may well have {(i * j) % 17}" for j in range(9))) for i in range(30)]
    return [*some, *many, some[3], (3, None), (None, None), (None, ""), (None, NOTICE), (50, "\n\n"), (51, "x" * 300_000 + "\n" + NOTICE), (-7, OTHER)]


@pytest.mark.parametrize("local_lines", [1 << 20, 3, 0])
def test_shared_lines_equal_plain_python(spark, rows, local_lines, monkeypatch):
    monkeypatch.setattr(line_dedup, "LOCAL_LINES", local_lines)
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 4)
    documents = spark.createDataFrame([(*row, "a", "b", "c") for row in rows], "doc_id long, text string, n_lines string, lost string, row string")
    found = line_dedup.drop_shared_lines(spark, documents.repartition(4))
    assert found.columns == ["doc_id", "text", "lost", "row", "n_lines", "n_dropped"]
    assert sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()], key=str) == expected(rows, 5)


def test_no_documents_give_no_rows(spark):
    assert line_dedup.drop_shared_lines(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_line_has_its_own_place():
    rng = np.random.default_rng(0)
    first, second = rng.integers(1, 2**62, (2, 5000))
    shards = []
    for shard in range(3):
        own = first % 3 == shard
        table = pa.table({"shard": np.full(own.sum(), shard, np.int32), "first": first[own], "second": second[own],
                          "n_documents": np.arange(own.sum()), "keeper": second[own]})
        shards += line_dedup.build_shard(table).to_pylist()
    index = line_dedup.load_index(shards, 3)
    place = line_dedup.probe(index, first, second)
    assert sorted(place) == list(range(5000))
    assert (index.keepers[place] == second).all()
    assert (line_dedup.probe(index, first + 3, second + 1) == -1).all()
