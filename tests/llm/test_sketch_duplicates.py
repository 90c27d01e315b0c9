"""Near duplicates found through sketches against a brute-force version. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from odoflow.llm import sketch_duplicates
from odoflow.llm.sketch_duplicates import linked_pairs, run_lengths, similar, sketch_duplicate_groups

SCHEMA = "doc_id long, text string, node string, component long, load int"


def brute_force(docs, size, percent):
    sets = []
    for _, text, *_ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                root[find(i)] = find(j)
    first = {}
    for i, (doc, *_) in enumerate(docs):
        if doc is not None:
            first[find(i)] = min(doc, first.get(find(i), doc))
    rows = [(doc, len(sets[i]), first.get(find(i))) for i, (doc, *_) in enumerate(docs)]
    return Counter((*row, row[0] is not None and row[0] == row[2]) for row in rows)


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(17)
    words = [f"w{i}" for i in range(500)]
    passage = " ".join(draw.choices(words, k=60))
    texts = [None, "", " \n\t", "one", "ONE", "one two", "same " * 90]
    for length in (4, 5, 6, 7, 8, 9, 12, 20, 40, 150, 400, 3000):
        base = draw.choices(words, k=length)
        for copy in range(12 if length < 400 else 5):
            changed = list(base)
            for at in draw.sample(range(length), min(length, draw.choice([0, 1, 1, 2, max(1, length // 22), max(1, length // 18)]))):
                changed[at] = draw.choice(words)
            texts.append(" ".join(changed[copy % 2:]))
    texts += [" ".join(draw.choices(words, k=draw.choice([10, 50, 200]))) + "\n" + passage for _ in range(40)]
    rows = [(i, text, "x", 1, 1) for i, text in enumerate(texts)]
    draw.shuffle(rows)
    return rows + [rows[9], rows[9], (None, texts[60], "x", 1, 1), (None, "only here", "x", 1, 1), (3, texts[70], "x", 1, 1)]


@pytest.mark.parametrize("size,percent,block", [(4, 80, 4_000_000), (4, 80, 3_000), (1, 80, 1_500), (3, 90, 4_000_000), (2, 60, 4_000)])
def test_groups_equal_brute_force(spark, docs, size, percent, block):
    found = sketch_duplicate_groups(spark.createDataFrame(docs, SCHEMA).repartition(3), size, percent, block)
    assert Counter(map(tuple, found.collect())) == brute_force(docs, size, percent)


def test_an_empty_table_gives_no_rows(spark):
    assert sketch_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_short_sets_always_share_a_run():
    for percent in (60, 80, 90):
        for union in range(1, 60):
            differing = union * (100 - percent) // 100
            longest = -(-(union - differing) // (differing + 1))
            for larger in range(union - differing, union + 1):
                smaller = 2 * union - differing - larger
                if 0 < smaller <= union:
                    assert any(n <= longest for n in set(run_lengths(percent, larger)) & set(run_lengths(percent, smaller)))


def test_many_alike_but_unlinked_sets_are_not_compared_one_by_one(monkeypatch):
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 63, 150, dtype=np.uint64)
    sets = []
    for changed in draw.integers(5, 40, 200):
        one = base.copy()
        one[draw.choice(150, changed, replace=False)] = draw.integers(0, 1 << 63, changed, dtype=np.uint64)
        sets.append(np.sort(one))
    compared = []
    monkeypatch.setattr(sketch_duplicates, "estimated_similarity",
                        lambda *pair, estimate=sketch_duplicates.estimated_similarity: compared.append(1) or estimate(*pair))
    links = linked_pairs(sets, np.ones(200, dtype=bool), np.arange(200), 80)
    assert len(compared) < 200 * 12

    def groups(pairs):
        group = np.arange(200)
        for i, j in pairs:
            group[group == group[i]] = group[j]
        return [int(np.flatnonzero(group == g)[0]) for g in group]

    assert all(similar(sets[i], sets[j], 80) for i, j in links)
    assert groups(links) == groups((i, j) for i in range(200) for j in range(i) if similar(sets[i], sets[j], 80))
    assert 1 < len(set(groups(links))) < 200
