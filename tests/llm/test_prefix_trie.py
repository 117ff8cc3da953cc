"""The trie of conversations against a plain dictionary of prefixes. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tablekit.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for prefix, own in members.items():
        for d in range(len(prefix) + 1):
            leaves[prefix[:d]] += not children[prefix]
            saved[prefix[:d]] += (len(own) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return Counter((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p], digest(ends[p])) for p, m in members.items())


@pytest.mark.parametrize("shard", [1000, 7])
def test_nodes_match_plain_prefixes(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    draw = random.Random(5)
    rows = []
    for c in range(120):
        # A third are the same conversation; the rest branch off at random.
        turns = [("user", "hi"), ("assistant", "é")] if c % 3 == 0 else [(draw.choice(["user", None]), draw.choice(["a", "bb", "", None])) for _ in range(draw.randint(1, 6))]
        rows += [(c * 11 - 300, k or None, role, text, "x") for k, (role, text) in enumerate(turns)]
    rows += [(5000, k, "user", "long", "x") for k in range(300)]
    conversations = defaultdict(list)
    for c, _, role, text, _ in rows:
        conversations[c].append((role or "", text or ""))
    conversations[9999] = []
    draw.shuffle(rows)
    data = spark.createDataFrame([*rows, (None, 1, "user", "x", "x")], SCHEMA)
    made = prefix_trie.prefix_trie(data, spark.createDataFrame([(9999,), (5000,)], "conv_id long"))
    assert Counter(map(tuple, made.collect())) == plain_trie(conversations)


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
