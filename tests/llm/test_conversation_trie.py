"""Prefix tries of conversations against a plain Python trie."""

import hashlib
import random

import pytest

from answerwise.llm import conversation_trie
from answerwise.llm.conversation_trie import SpillingQueue


def plain_trie(conversations):
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
        ends.setdefault(turns, []).append(conv)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}
    rows = []
    for path, convs in members.items():
        below = [q for q in members if q[:len(path)] == path]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q)
        ids = ",".join(map(str, sorted(ends.get(path, []))))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]),
                     sum(not children[q] for q in below), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("limits", [{}, {"tier_size": 3, "queue_limit": 4}])
def test_trie_matches_plain_python(spark, limits):
    # made-up turns: a common opening, exact copies, one long conversation, and null or empty values
    draw = random.Random(4)
    conversations = {k: tuple(("user" if d % 2 else "bot", draw.choice(["é", "yes", "no", ""])) for d in range(draw.randrange(6)))
                     for k in range(60)}
    conversations |= {k: (("user", "hello"), ("bot", "hi")) for k in range(200000, 200030)}
    conversations[999] = tuple(("user", str(d // 2)) for d in range(150))
    rows = [(conv, d * 3 if d else None, role, text or None, "clash") for conv, turns in conversations.items()
            for d, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", "")],
                                  "conv_id long, turn long, role string, text string, node string").repartition(4)
    every = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    out = conversation_trie.trie_report(turns, every, **limits).select(names)
    assert sorted(map(tuple, out.collect()), key=str) == plain_trie(conversations)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.trie_report(none).count() == 0


def test_queue_returns_items_in_order_from_memory_and_files():
    draw = random.Random(1)
    queue, items = SpillingQueue(10), [(draw.randrange(40), k) for k in range(500)]
    for item in items:
        queue.push(item)
    assert [i for key in range(40) for i in queue.take((key,))] == sorted(items)
    assert not queue.items and not queue.runs
