"""The prefix tree against one built conversation by conversation."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from legible.llm import conversations
from legible.llm.conversations import prefix_tree


def plain_tree(turns: list[tuple], others: list[int] = ()) -> set[tuple]:
    spoken = defaultdict(list, {conv: [] for conv in others})
    for conv, turn, role, text in turns:
        spoken[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(set)
    for conv, said in spoken.items():
        said = tuple(part[2:] for part in sorted(said))
        ends[said].add(conv)
        for depth in range(len(said) + 1):
            members[said[:depth]].add(conv)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    children = {node: sum(len(other) == len(node) + 1 for other in below[node]) for node in members}
    saved = {node: (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0 for node in members}
    return {
        (
            min(members[node]),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(members[node]),
            children[node],
            sum(not children[other] for other in below[node]),
            sum(saved[other] for other in below[node]),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node in members
    }


def made_up_turns(count: int, longest: int, seed: int) -> list[tuple]:
    """Invented chats over few texts, so that many begin alike."""
    draw, turns = random.Random(seed), []
    for conv in range(count):
        steady = draw.random()
        for turn in range(draw.randint(1, longest)):
            text = draw.choice(["", "é", None, "hello"]) if draw.random() > steady else "yes"
            turns.append((conv * 700 - 900, turn or None, draw.choice(["user", "user", None]) if draw.random() < 0.1 else "user", text))
    draw.shuffle(turns)
    return turns


SCHEMA = "conv_id long, turn long, role string, text string"


def test_tree_equals_the_plain_one(spark):
    turns = made_up_turns(150, 9, 1)
    rows = prefix_tree(spark.createDataFrame(turns, SCHEMA)).collect()
    assert {tuple(row) for row in rows} == plain_tree(turns)
    assert len(rows) == len(plain_tree(turns))


def test_totals_cross_many_bands(spark, monkeypatch):
    monkeypatch.setattr(conversations, "HEIGHT", 2)
    turns = made_up_turns(60, 25, 2)
    assert {tuple(row) for row in prefix_tree(spark.createDataFrame(turns, SCHEMA)).collect()} == plain_tree(turns)


def test_conversations_without_turns_and_odd_rows(spark):
    # Made-up rows: repeated turns, extra columns with the names of internal ones.
    turns = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi"), (3, 5, None, None)]
    df = spark.createDataFrame([(*row, 1, 1) for row in [*turns, (None, 0, "user", "hi")]], SCHEMA + ", depth int, a int")
    others = spark.createDataFrame([(7,), (2,), (None,)], "conv_id long")
    assert {tuple(row) for row in prefix_tree(df, others).collect()} == plain_tree(turns, [7])
    assert prefix_tree(df.limit(0)).count() == 0
