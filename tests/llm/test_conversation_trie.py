"""The conversations' prefix trie against a plain Python one. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallgrass.llm import frequency, queries

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    result, below = [], {}
    for prefix in sorted(members, key=len, reverse=True):
        leaves = sum(below[c][0] for c in children[prefix]) or 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        below[prefix] = leaves, own + sum(below[c][1] for c in children[prefix])
        ends = ",".join(str(c) for c in sorted(members[prefix]) if len(conversations[c]) == len(prefix))
        result.append((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]),
                       len(children[prefix]), *below[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    """Copies, beginnings of each other, long and turnless conversations, and ones that part at every depth."""
    rng = random.Random(4)
    long = [("user" if i % 2 else "assistant", f"ünd {i % 3}") for i in range(40)]
    made = {i: long[:rng.randrange(41)] for i in range(0, 60)}
    made |= {100 + i: [*long[:i], ("user", f"other {i % 4}"), *long[:i % 7]] for i in range(40)}
    made |= {3000 - i: long[:13] for i in range(1500)}
    made |= {-5: [], 5000: [], 5001: [("", "")], 5002: [("user", "alone")] * 9, 5003: [("user", "alone")] * 4}
    return made


@pytest.mark.parametrize("hot_keys", [10_000, 2])
def test_nodes_equal_a_plain_trie(spark, conversations, hot_keys, monkeypatch):
    monkeypatch.setattr(frequency, "HOT_KEYS", hot_keys)
    rows = [(c, None if i == 0 else 2 * i, role or None, text or None, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x", "y")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 5000]], "conv_id long")
    found = queries.conversation_trie_nodes(spark, turns, ids)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(conversations)


def test_repeated_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a", "", ""), (1, 1, "user", "a", "", ""), (1, 1, "user", "b", "", "")], SCHEMA)
    both = turns.unionByName(turns.withColumn("conv_id", F.lit(2).cast("long")).orderBy(F.desc("text")))
    found = queries.conversation_trie_nodes(spark, both, both.select("conv_id"))
    assert [r.n_convs for r in found.collect()] == [2, 2, 2, 2]
    assert queries.conversation_trie_nodes(spark, turns.limit(0), turns.limit(0)).count() == 0
