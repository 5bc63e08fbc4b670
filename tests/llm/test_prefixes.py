"""The tree of shared conversation beginnings against a plain version that holds all sequences in memory."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidewater.llm import prefixes


def plain_tree(turns, ids):
    """All nodes with their values, from (conv_id, turn, role, text) rows."""
    told = {c: [] for c in ids}
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        told.setdefault(conv, []).append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(list)
    for conv, said in told.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(told[c]) == len(node))
        found[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return found


def made_up_turns():
    """Chats of random short turns (invented), a long one, copies, one that grows by a turn each, and odd rows."""
    drawn = random.Random(2)
    chats = [[drawn.choice(["hi", "hi there", "no", ""]) for _ in range(drawn.randrange(1, 7))] for _ in range(60)]
    chats += [["same", "words"]] * 30 + [["more"] * k for k in range(1, 25)] + [[f"turn {k}" for k in range(90)]]
    rows = [(c, t, "user" if t % 2 else "bot", text) for c, chat in enumerate(chats) for t, text in enumerate(chat)]
    odd = [(500, None, "user", "x"), (500, None, None, None), (500, 3, "user", None), (501, 1, "bot", "a"), (501, 1, "bot", "a")]
    return rows + odd + [(-7, 2, "bot", "b"), (-7, 1, "bot", "c")]


@pytest.mark.parametrize("limit", [2, 60, 100_000])
def test_tree_equals_plain_version_however_it_is_split(spark, monkeypatch, limit):
    monkeypatch.setattr(prefixes, "SLICE", 10)  # the long conversation has several slices
    turns, extra = made_up_turns(), [900, 901]  # two conversations without turns
    frame = spark.createDataFrame([(*r, "x", "y") for r in turns], "conv_id long, turn long, role string, text string, key string, top string")
    ids = spark.createDataFrame([(c,) for c in extra], "conv_id long")
    tree = prefixes.prefix_tree(frame, ids, limit=limit).collect()
    found = {(r.conv_id, r.depth): tuple(r[2:]) for r in tree}
    assert len(found) == len(tree)
    assert found == plain_tree(turns, extra)


def test_no_conversations_give_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_tree(none, none).count() == 0
