"""The conversation trie against plain Python, on made-up chats."""

import hashlib
import random

import pytest

from effortlens.llm import prefix_trie

CHATS = "conv_id long, turns array<struct<role: string, text: string>>"


def plain_trie(chats):
    members = {}
    for conv_id, turns in chats:
        if conv_id is not None:
            turns = tuple((t[0] or "", t[1] or "") for t in turns or [])
            for d in range(len(turns) + 1):
                members.setdefault(turns[:d], []).append((conv_id, len(turns)))
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(map(str, sorted(c for c, size in convs if size == len(prefix))))
        parent = min(c for c, _ in members[prefix[:-1]]) if prefix else None
        rows.append((min(c for c, _ in convs), len(prefix), parent, len(convs), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_chats(seed, n):
    """Invented chats that often begin alike; a third of them are the same one."""
    rng = random.Random(seed)
    chats = [(i, [("user", rng.choice(["hi", "hello", "é"]))] + [(rng.choice("ua"), rng.choice("xyz") * rng.randrange(3))
                                                                    for _ in range(rng.randrange(6))]) for i in range(n)]
    return [(i, [("user", "hi"), ("assistant", "what can I do")] if i % 3 == 0 else turns) for i, turns in chats]


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_trie_equals_plain_python(spark, parts, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 4)
    chats = made_up_chats(parts, 120) + [(500, None), (501, []), (502, [(None, None)]), (502, [(None, None)]), (None, [("user", "hi")]),
                                         (503, [("user", "long")] * 300)]
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = prefix_trie.prefix_trie(spark.createDataFrame(chats, CHATS)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, got), key=str) == plain_trie(chats)


def test_only_turnless_chats_and_none(spark):
    chats = [(3, []), (1, [])]
    assert [tuple(r) for r in prefix_trie.prefix_trie(spark.createDataFrame(chats, CHATS)).collect()] == plain_trie(chats)
    assert prefix_trie.prefix_trie(spark.createDataFrame([], CHATS)).count() == 0


def test_turns_are_gathered_in_order(spark):
    # Made-up chat rows.
    rows = [(1, 2, "user", "b"), (1, None, "system", "s"), (1, 1, None, "a"), (1, 2, "user", "a"), (2, 0, "user", None)]
    got = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id")
    assert [[tuple(t) for t in r["turns"]] for r in got.collect()] == [
        [("system", "s"), ("", "a"), ("user", "a"), ("user", "b")], [("user", "")]]
