"""The prefix trie equals one built turn by turn.  All turns are made up for
the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from oeeforge.llm.conversation_trie import build_trie
from oeeforge.llm.queries import conversation_prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        saved[path] = own + sum(saved[p] for p in below)
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        rows.add(
            (
                min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                len(below), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


def rows_of(df) -> list[tuple]:
    names = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()
    return [tuple(r) for r in df.select(*names).collect()]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_trie_built_turn_by_turn(spark, seed):
    rng = random.Random(seed)
    said = [("user", "ä"), ("assistant", "ä"), ("user", "bcd"), ("", "")]
    conversations = {}
    for conv in rng.sample(range(-50, 10_000), 120):
        start = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.7 else []
        conversations[conv] = start[: rng.randint(0, 30)] + rng.choices(said, k=rng.choice([0, 1, 3, 25]))
    rows = [(c, n * 3000, r or None, t or None) for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    got = rows_of(conversation_prefixes(spark.createDataFrame(rows, SCHEMA), ids))
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "first", "x"), (1, 0, "user", "second", "x"), (2, 5, "user", "first", "y"),
        (2, 5, "user", "first", "y"), (None, 0, "user", "nobody's", "z"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA + ", n_convs string")
    want = plain_trie({1: [("user", "first"), ("user", "second")], 2: [("user", "first")] * 2})
    assert set(rows_of(conversation_prefixes(turns))) == want


def test_no_conversations(spark):
    trie = build_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.isEmpty() and trie.ends.isEmpty()


def test_conversations_that_end_at_one_node_are_listed_in_order(spark):
    turns = spark.createDataFrame([(c, 0, "user", "hello") for c in range(9000, 0, -1)], SCHEMA)
    parts = build_trie(turns).ends.orderBy("part").collect()
    assert [m for p in parts for m in p.members] == list(range(1, 9001))
    assert max(len(p.members) for p in parts) <= 4096
    assert {(p.conv_id, p.depth) for p in parts} == {(1, 1)}
