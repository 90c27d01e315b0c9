"""The conversation trie against a brute-force version. All dialogues are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from odoflow.llm.prefix_trie import SlotTable, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, words int"


def brute_force(turns, more=()):
    """Every node as a row, found by walking a dictionary of prefixes."""
    conversations = {c: [] for c in more}
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv, said in conversations.items():
        path = tuple(t[2:] for t in sorted(said, key=lambda t: t[:2]))
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
        ends[path].append(conv)
    rows = []
    for path in members:
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ids = ",".join(map(str, sorted(ends.get(path, []))))
        rows.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                     len(children), len(leaves), saved, sha256(ids.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def turns():
    draw = random.Random(3)
    lines = ["hello", "hello there", "tell me more", "no", "", None, " \n", "é ü words"]
    rows = []
    for conv in range(-3, 60):
        for turn in range(draw.choice([1, 2, 3, 5])):
            rows.append((conv, turn or None, ["user", "assistant", None][turn % 3], draw.choice(lines[:3] if turn < 2 else lines), "x", 1))
    rows += [(conv, turn, "user", "copied", "x", 1) for conv in range(5000, 5040) for turn in range(4)]
    rows += [(70, turn, "user", f"long {turn % 7}", "x", 1) for turn in range(150)]
    rows += [(71, turn, "user", f"long {turn % 7}", "x", 1) for turn in range(120)]
    return rows + [(None, 1, "user", "nobody's", "x", 1)]


@pytest.mark.parametrize("window", [1_000_000, 7, 1])
def test_nodes_equal_brute_force(spark, turns, window):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000" if window > 7 else "5")
    try:
        more = spark.createDataFrame([(1,), (900,), (901,), (None,)], "conv_id long")
        found = prefix_trie(spark.createDataFrame(turns, SCHEMA).repartition(3), more, window_rows=window).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=str) == brute_force(turns, (900, 901))


def test_repeated_rows_are_turns_and_an_empty_table_has_no_nodes(spark):
    rows = [(1, 0, "user", "again", "x", 1)] * 2 + [(2, 0, "user", "again", "x", 1)]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_gapless_and_unknown_keys_have_none():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), dtype=np.uint64), axis=0)
    table = SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000])) == list(range(4000))
    assert (table.slots(keys[4000:]) == -1).all()
