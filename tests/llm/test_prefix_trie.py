"""The trie of conversation beginnings against brute force."""

import random
from collections import defaultdict

import pytest

from furrow.llm.prefix_trie import prefix_trie
from furrow.llm.spill_queue import SpillQueue


def brute(rows, ids):
    """One row per beginning, as (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved)."""
    turns = {i: [] for i in ids}
    for id, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns.setdefault(id, []).append((role or "", text or ""))
    members = defaultdict(list)
    for id, own in turns.items():
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(id)
    name = {k: min((i for i in v if i is not None), default=None) for k, v in members.items()}
    out = []
    for node, own in members.items():
        below = [k for k in members if k[: len(node)] == node]
        children = [k for k in below if len(k) == len(node) + 1]
        leaves = [k for k in below if not any(x[: len(k)] == k and len(x) > len(k) for x in below)]
        saved = sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in below if k)
        out.append((name[node], len(node), name[node[:-1]] if node else None, len(own), len(children), len(leaves), saved))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def chats():
    """Made-up turns from few texts, so that many conversations start alike."""
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["a", "é", ""])) for c in range(120) for t in range(rng.randint(0, 6))]
    rows += [(c, t, "user", "same") for c in range(200, 260) for t in range(5)]
    return [*rows, (None, 0, None, None), (None, None, "user", "x"), (7, None, "user", None), (8, 0, "user", "a"), (8, 0, "user", "a")]


@pytest.mark.parametrize("top_nodes, queued", [(1 << 14, 1000), (5, 2), (40, 1)])
def test_nodes_equal_brute_force(spark, chats, top_nodes, queued):
    schema = "conv_id long, turn int, role string, text string"
    ids = spark.createDataFrame([(i,) for i in (3, 998, 999)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(chats, schema), ids, top_nodes=top_nodes, queued=queued)
    assert sorted((tuple(r)[1:] for r in got.nodes.collect()), key=str) == brute(chats, (3, 998, 999))
    assert got.ends.count() == len({r[0] for r in chats} | {3, 998, 999})
    assert prefix_trie(spark.createDataFrame([], schema)).nodes.count() == 0


def test_one_long_conversation(spark):
    rows = [(1, t, "user", "x" * (t % 3)) for t in range(3000)]
    nodes = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), top_nodes=100, queued=10).nodes
    assert {(r.n_convs, r.n_leaves, r.saved) for r in nodes.collect()} == {(1, 1, 0)} and nodes.count() == 3001


def test_queue_returns_all_entries_in_order():
    rng, queue, want, got = random.Random(1), SpillQueue(7), [], []
    for _ in range(3000):
        if rng.random() < 0.6:
            want.append(x := rng.randrange(1000))
            queue.push((x,))
        elif queue.first():
            assert queue.first() == (min(want),)
            want.remove(queue.pop()[0])
    while queue.first():
        got.append(queue.pop()[0])
    assert got == sorted(want) and queue.spilled
