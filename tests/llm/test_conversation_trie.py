"""The conversation trie against a plain dictionary of prefixes, on small conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from pubtrace.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def _expected(conversations):
    """Plain version: every prefix of every conversation, each with its members."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(set)
    for p in members:
        if p:
            children[p[:-1]].add(p)
    leaves, saved = defaultdict(int), defaultdict(int)
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(members[p]) - 1) * len(p[-1][1]) if p else 0
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
                   ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p))) for p, m in members.items())


def _found(turns, ids=None):
    openings, ends = trie.conversation_trie(turns, ids)
    last = defaultdict(list)
    for r in ends.collect():
        last[r["node"]].append(r["conv_id"])
    digests = {r["node"]: r["ends_sha256"] for r in trie.member_digests(ends).collect()}
    assert digests == {n: hashlib.sha256(",".join(map(str, sorted(c))).encode()).hexdigest() for n, c in last.items()}
    rows = openings.collect()
    assert len({r["node"] for r in rows}) == len(rows)
    return sorted((*[r[c] for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
                   ",".join(map(str, sorted(last[r["node"]])))) for r in rows)


def _rows(conversations):
    return [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("piece", [3, 15, 1024])
def test_openings_match_plain_prefixes(spark, monkeypatch, piece):
    monkeypatch.setattr(trie, "PIECE", piece)
    monkeypatch.setattr(trie, "BLOCK", piece)
    rng = random.Random(piece)
    conversations = {}
    for c in range(90):
        # Half begin like an earlier conversation; some are copies, some end within another.
        start = conversations[rng.randrange(c)] if c and rng.random() < 0.6 else []
        own = [(rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "é" * 3, ""])) for _ in range(rng.randrange(7))]
        conversations[c] = start[:rng.randrange(12)] + own
    conversations[200] = [("user", str(i)) for i in range(40)]
    for k in (3, 17, 38, 40):
        conversations[200 + k] = conversations[200][:k] + [("user", "end")] * (k % 2)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert _found(spark.createDataFrame(_rows(conversations), SCHEMA), ids) == _expected(conversations)


def test_odd_conversations(spark):
    rows = [(1, None, None, None, "x"), (1, 5, "user", "a", "x"), (1, 5, "user", "a", "x"), (2, 0, "", "", "x"), (None, 1, "user", "lost", "x")]
    same = {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")]}
    assert _found(spark.createDataFrame(rows, SCHEMA)) == _expected(same)
    assert _found(spark.createDataFrame([], SCHEMA)) == []
    only = spark.createDataFrame([(7,), (7,), (3,)], "conv_id long")
    assert _found(spark.createDataFrame([], SCHEMA), only) == [(3, 0, None, 2, 0, 1, 0, "3,7")]
