"""The prefix trie against one built from whole turns in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from nowcast.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, words string, path int"


def made_up_turns() -> list[tuple]:
    """Made-up chats over a few short turns, so that they share many prefixes; one group holds a third of them."""
    choose = random.Random(4)
    rows = []
    for conv in range(90):
        if conv % 3:
            turns = [choose.choice(["yes", "no", "well  then\n", "", None]) for _ in range(choose.randint(1, 6))]
        else:
            turns = ["good morning", "hello to you"]
        rows += [(conv - 20, k or None, "user" if k % 2 else None, text, "mine", 1) for k, text in enumerate(turns)]
    rows += [(500, 0, "user", "word " * 5_000, None, None), (501, 3, "b", "tie", None, None), (501, 3, "a", "tie", None, None)]
    rows += [(502, 1, "user", "twice", None, None)] * 2 + [(None, 1, "user", "nobody's", None, None)]
    return rows


def trie_in_memory(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for conv, turns in sorted(conversations.items()):
        path = tuple(turn[2:] for turn in sorted(turns))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    digest = {path: hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest() for path in members}
    return [
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p], digest[p]) for p, m in members.items()
    ]


@pytest.mark.parametrize("sample", [5, 4_000])
def test_trie_equals_one_built_in_memory(spark, monkeypatch, sample):
    monkeypatch.setattr(prefix_trie, "SAMPLE", sample)
    rows = made_up_turns()
    turns = prefix_trie.conversation_turns(spark.createDataFrame(rows, SCHEMA))
    found = [tuple(row) for row in prefix_trie.prefix_trie(turns).collect()]
    assert sorted(found, key=str) == sorted(trie_in_memory(rows), key=str)


def test_conversations_without_turns_end_at_the_root(spark):
    empty = spark.createDataFrame([(7, []), (3, [])], "conv_id long, turns array<struct<digest string, words int>>")
    (root,) = prefix_trie.prefix_trie(empty).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())


def test_no_conversations(spark):
    turns = prefix_trie.conversation_turns(spark.createDataFrame([], SCHEMA))
    assert prefix_trie.prefix_trie(turns).count() == 0
