"""Ranked search against a brute-force version that scores every document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from odoflow.llm.ranked_search import rank_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(queries, docs, k=10):
    counts = [(i, Counter(terms_of(text))) for i, text, *_ in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    total, holding = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text, *_ in queries:
        if item is not None:
            asked.setdefault(item, set()).update(terms_of(text))
    rows = []
    for item, terms in asked.items():
        scored = []
        for doc, c in counts:
            m = 100 - 90 + 90 * c.total() * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)] + ["Été", "naïve", "東京", "x1y2"]
    chances = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: "".join(w + draw.choice([" ", ", ", "\n", "-", "\x00"]) for w in draw.choices(words, chances, k=n))
    docs = [(i, text(draw.choice([1, 5, 30, 200])), "a", 1) for i in range(700)]
    docs += [(i, docs[3][1], "copy", 1) for i in range(700, 730)] + [(730, text(20_000), "long", 1), (731, None, "", 1), (732, " .,\n", "", 1),
                                                                     (None, "w1 w2 w3", "", 1), docs[5], docs[5]]
    queries = [(i, text(draw.choice([1, 3, 40])), 7) for i in range(25)]
    queries += [(90, None, 7), (91, "", 7), (92, "unknown term", 7), (93, docs[3][1], 7), (None, "w1", 7), (3, "W7 and more", 7), queries[4],
                (94, "W0", 7)]
    return queries, docs


@pytest.mark.parametrize("options", [{}, {"shard_docs": 64}, {"shard_docs": 300, "pass_bytes": 500}, {"k": 3}])
def test_best_documents_equal_brute_force(spark, tables, options):
    queries, docs = tables
    found = rank_documents(spark.createDataFrame(queries, "item_id long, text string, rank int"),
                           spark.createDataFrame(docs, "doc_id long, text string, item_id string, score int").repartition(3), **options)
    assert sorted(map(tuple, found.collect())) == brute_force(queries, docs, options.get("k", 10))


def test_empty_tables_give_no_rows(spark, tables):
    no_items = spark.createDataFrame([], "item_id long, text string")
    no_docs = spark.createDataFrame([], "doc_id long, text string")
    items, docs = spark.createDataFrame([(1, "w1")], no_items.schema), spark.createDataFrame([(1, "w1 w2")], no_docs.schema)
    assert [rank_documents(a, b).count() for a, b in ((no_items, docs), (items, no_docs), (no_items, no_docs))] == [0, 0, 0]
