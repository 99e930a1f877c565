"""The tree of conversation prefixes. All chat turns are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from quoteframe.llm.parentheses import Parentheses
from quoteframe.llm.prefix_tree import prefix_tree


def _nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes by listing every prefix of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = lambda p: [q for q in members if q[: len(p)] == p]
    children = lambda p: sum(len(q) == len(p) + 1 for q in below(p))
    out = []
    for p, m in members.items():
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below(p) if q)
        ids = ",".join(map(str, sorted(ends[p]))).encode()
        out.append((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children(p), sum(not children(q) for q in below(p)), saved, hashlib.sha256(ids).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("shard_turns", [500_000, 20, 1])
def test_nodes_equal_those_of_all_listed_prefixes(spark, shard_turns):
    rng = np.random.default_rng(3)
    conversations = {2**60 + i: [(["user", "assistant"][d % 2], "é" * int(rng.integers(0, 3))) for d in range(rng.integers(0, 6))] for i in range(60)}
    conversations |= {i: [("user", "the same"), ("assistant", "answer")] for i in range(-1500, 1500)}
    conversations[5] = [("user", "the same")] * 300
    rows = [(c, d if d else None, r, t or None, "clash") for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", ""))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, chain string").repartition(3)
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = sorted(map(tuple, prefix_tree(turns, listed, shard_turns).collect()), key=lambda r: r[:2])
    assert got == _nodes(conversations)


def test_no_conversation_gives_no_node(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def test_closing_bits_equal_those_of_a_stack():
    rng = np.random.default_rng(5)
    for size in (1, 40, 3000):
        bits, open_nodes, closes = [], [], {}
        while len(bits) < 2 * size:
            opens_left = size - sum(bits)
            if opens_left and (not open_nodes or rng.random() < 0.6):
                open_nodes.append(len(bits))
                bits.append(True)
            else:
                closes[open_nodes.pop()] = len(bits)
                bits.append(False)
        opens = np.array(sorted(closes))
        assert Parentheses(np.array(bits)).find_close(opens).tolist() == [closes[o] for o in opens]
