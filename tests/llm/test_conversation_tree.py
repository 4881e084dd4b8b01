"""The tree of shared beginnings against a plain version, and the radix tree on its own."""

from __future__ import annotations

import hashlib
import random

from casoflow.llm.conversation_tree import conversation_tree
from casoflow.llm.radix_tree import RadixTree


def test_radix_tree_in_all_layouts():
    draw = random.Random(1)
    keys = {bytes(draw.choices(range(256 if k % 2 else 3), k=4)) for k in range(3000)} | {b"", b"\x01\x02", b"\xff" * 40}
    keys |= {bytes([k]) for k in range(40)}
    tree = RadixTree()
    for key in draw.sample(sorted(keys), len(keys)):
        tree.insert(key, key)
    found, visits = [], [(tree.root, b"")]
    while visits:
        node, key = visits.pop()
        if node.value is not None:
            assert node.value == key
            found.append(key)
        visits.extend(reversed([(child, key + child.path) for child in node.in_order()]))
    assert found == sorted(keys)


def _plain_tree(turns):
    """Every node from all beginnings of all conversations."""
    members, told = {}, {}
    for conv_id, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        told.setdefault(conv_id, []).append((role or "", text or ""))
    for conv_id, own in told.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(conv_id)
    rows = set()
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(held) if len(told[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(held), len(node), parent, len(held), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_tree_equals_plain_tree(spark):
    # Made-up conversations: a third are the same, many share a first turn, some are cut short or have no numbers.
    draw = random.Random(7)
    turns = []
    for conv_id in range(400):
        if conv_id % 3 == 0:
            told = ["Hello", "Hi, how can I help?", "Sum é", ""]
        else:
            told = ["Hello" if draw.random() < 0.7 else "Good day"] + [draw.choice(["yes", "no", "", "ñandú", None]) for _ in range(draw.randrange(5))]
        turns += [(conv_id, k or None, "user" if k % 2 == 0 else None, text) for k, text in enumerate(told)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(7)
    got = conversation_tree(df).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _plain_tree(turns)


def test_no_conversations_and_one(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert conversation_tree(spark.createDataFrame([], schema)).collect() == []
    one = conversation_tree(spark.createDataFrame([(7, 0, "user", "x" * 1_000_000), (None, 0, "user", "lost")], schema)).collect()
    assert sorted((r["conv_id"], r["depth"], r["parent_conv_id"], r["n_leaves"], r["saved_tokens"]) for r in one) == [
        (7, 0, None, 1, 0),
        (7, 1, 7, 1, 0),
    ]
