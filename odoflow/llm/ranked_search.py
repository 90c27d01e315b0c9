"""Ranked full-text search: the best documents for every item of a query table.

1. One scan of the documents notes, for the terms that the queries use, how
   often each stands in each document. Corpus statistics come from all of it.
2. Documents are read in shards of bounded size. A shard holds an inverted
   list per term, cut into blocks of neighbouring documents; positions are
   stored relative to their block, and the highest score of a block is known
   without opening it.
3. Block-Max MaxScore answers the queries: lists are added up in the order of
   their highest possible score until the rest together can't lift a new
   document into the best ``k``. The other lists are only looked up for the
   documents found so far, and only in blocks whose highest score could still
   matter.
4. A task carries each query's best documents from shard to shard, so later
   shards start with a high bar; the tasks' lists are merged at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from odoflow.llm.hashing import TERM_BYTES, text_slices, word_hashes
from odoflow.llm.staging import staged

# Queries with this much text together are answered in one pass over the documents.
PASS_BYTES = 16_000_000
SHARD_DOCS = 1 << 16
SHARD_POSTINGS = 8_000_000
BLOCK_BITS = 8


def _terms(texts: pa.Array):
    """Per slice of a string column: its term hashes and each row's first term."""
    for _, data, offsets in text_slices(texts):
        yield word_hashes(data, offsets, fold_case=True, word_bytes=TERM_BYTES)


def _count_terms(vocabulary: np.ndarray):
    """Each document's number of terms, and which of ``vocabulary`` (sorted) it has how often."""
    def count(batches):
        for batch in batches:
            lengths, ends, terms, times, given = [], [np.zeros(1, dtype=np.int64)], [], [], 0
            for hashes, bounds in _terms(batch.column(1)):
                at = np.searchsorted(vocabulary, hashes)
                asked = vocabulary[np.minimum(at, len(vocabulary) - 1)] == hashes if len(vocabulary) else np.zeros(len(at), dtype=bool)
                rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[asked]
                pairs, counts = np.unique(rows * len(vocabulary) + at[asked], return_counts=True)
                row, term = np.divmod(pairs, max(1, len(vocabulary)))
                lengths.append(np.diff(bounds))
                ends.append(given + np.searchsorted(row, np.arange(1, len(bounds))))
                terms.append(term)
                times.append(counts)
                given += len(pairs)
            offsets = pa.array(np.concatenate(ends), pa.int32())
            none = [np.zeros(0, dtype=np.int64)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(lengths + none)),
                 *[pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x + none), pa.int32())) for x in (terms, times)]],
                ["doc_id", "n_terms", "terms", "times"])
    return count


class Shard:
    """Inverted lists over the documents of ``rows``, in blocks with known highest scores."""

    def __init__(self, rows: pa.Table, n_docs: int, n_terms: int):
        self.ids = rows["doc_id"].to_numpy()
        # Whole numbers of any size: documents x terms can pass 64 bits in a large corpus.
        norms = np.array([8 * (10 + 90 * n * n_docs // n_terms) for n in rows["n_terms"].to_pylist()], dtype=np.int64)
        lists = rows["terms"].combine_chunks()
        terms = lists.flatten().to_numpy().astype(np.int64)
        times = rows["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        docs = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
        self.n_blocks = (len(rows) >> BLOCK_BITS) + 1
        scores = 1_000_000_000 * times // (1_000 * times + norms[docs])
        order = np.argsort(terms, kind="stable")
        terms, docs, self.scores = terms[order], docs[order], scores[order].astype(np.int32)
        self.offsets = (docs & ((1 << BLOCK_BITS) - 1)).astype(np.uint8)
        keys = terms * self.n_blocks + (docs >> BLOCK_BITS)
        self.starts = np.flatnonzero(np.diff(keys, prepend=-1))
        self.blocks = keys[self.starts]
        self.highest = np.maximum.reduceat(self.scores, self.starts) if len(keys) else self.scores
        self.starts = np.append(self.starts, len(keys))

    def block_range(self, term: int) -> slice:
        return slice(*np.searchsorted(self.blocks, [term * self.n_blocks, (term + 1) * self.n_blocks]))

    def open(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents, ascending, and scores of a list's ``blocks``, given by their places in ``self.blocks``."""
        sizes = self.starts[blocks + 1] - self.starts[blocks]
        at = np.repeat(self.starts[blocks] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        first = (self.blocks[blocks] % self.n_blocks) << BLOCK_BITS
        return np.repeat(first, sizes) + self.offsets[at], self.scores[at].astype(np.int64)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """``(doc_id, score)`` of the ``k`` best documents among those that score at least ``bar``."""
        ranges = [self.block_range(term) for term in terms.tolist()]
        most = np.array([self.highest[r].max(initial=0) for r in ranges]) * weights
        order = np.argsort(-most, kind="stable")
        rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
        scores = np.zeros(len(self.ids), dtype=np.int64)

        def raised(reached: np.ndarray) -> int:
            return max(bar, int(np.partition(reached, len(reached) - k)[len(reached) - k])) if len(reached) >= k else bar

        essential = 0
        while essential < len(order) and rest[essential] >= bar:
            term = order[essential]
            docs, gained = self.open(np.arange(ranges[term].start, ranges[term].stop))
            scores[docs] += weights[term] * gained
            bar = raised(scores)
            essential += 1
        found = np.flatnonzero((scores > 0) & (scores + rest[essential] >= bar))
        others = order[essential:]
        # The most that this and all later lists can add to a document of each block.
        limits = np.zeros((len(others) + 1, self.n_blocks), dtype=np.int64)
        for i in range(len(others) - 1, -1, -1):
            limits[i] = limits[i + 1]
            limits[i, self.blocks[ranges[others[i]]] % self.n_blocks] += weights[others[i]] * self.highest[ranges[others[i]]]
        for i, term in enumerate(others):
            found = found[scores[found] + limits[i, found >> BLOCK_BITS] >= bar]
            wanted = np.zeros(self.n_blocks, dtype=bool)
            wanted[found >> BLOCK_BITS] = True
            blocks = np.arange(ranges[term].start, ranges[term].stop)
            docs, gained = self.open(blocks[wanted[self.blocks[blocks] % self.n_blocks]])
            if len(docs):
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                scores[found] += np.where(docs[at] == found, weights[term] * gained[at], 0)
                bar = raised(scores[found])
        found = found[scores[found] >= bar]
        return top(self.ids[found], scores[found], k)


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(items: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int, shard_docs: int):
    def shards(batches):
        held, docs, postings = [], 0, 0
        for batch in batches:
            for start in range(0, len(batch), shard_docs):
                part = batch.slice(start, shard_docs)
                if held and (docs + len(part) > shard_docs or postings > SHARD_POSTINGS):
                    yield pa.Table.from_batches(held)
                    held, docs, postings = [], 0, 0
                held.append(part)
                docs += len(part)
                postings += len(part.column(2).flatten())
        if held:
            yield pa.Table.from_batches(held)

    def search(batches):
        leaders = {item: (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for item, _ in items}
        for rows in shards(batches):
            shard = Shard(rows, n_docs, n_terms)
            for item, terms in items:
                ids, scores = leaders[item]
                new_ids, new_scores = shard.best(terms, weights[terms], k, int(scores[-1]) if len(scores) == k else 1)
                leaders[item] = top(np.append(ids, new_ids), np.append(scores, new_scores), k)
        for item, (ids, scores) in leaders.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])
    return search


def _answer(items: list[tuple[int, str]], docs: DataFrame, k: int, shard_docs: int) -> DataFrame:
    hashes, bounds = zip(*_terms(pa.array([text for _, text in items], pa.string())))
    asked = [np.unique(part[begin:end]) for part, cuts in zip(hashes, bounds) for begin, end in zip(cuts[:-1], cuts[1:])]
    vocabulary = np.unique(np.concatenate(asked))
    postings = staged(docs.mapInArrow(_count_terms(vocabulary), "doc_id long, n_terms long, terms array<int>, times array<int>")
                      .where("n_terms > 0"), "term-counts")
    n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One figure per term of this pass's queries.
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)
    numbered = [(item, np.searchsorted(vocabulary, terms)) for (item, _), terms in zip(items, asked)]
    return postings.mapInArrow(_search(numbered, weights, n_docs, n_terms, k, shard_docs), "item_id long, doc_id long, score long")


def rank_documents(queries: DataFrame, docs: DataFrame, k: int = 10, pass_bytes: int = PASS_BYTES,
                   shard_docs: int = SHARD_DOCS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``k`` best of ``docs(doc_id, text)`` for every row of ``queries(item_id, text)``.

    Terms are runs of letters and digits (all characters beyond ASCII are
    letters; A-Z counts as a-z). With N documents that have a term, L terms in
    all, n terms in the document, and a term that stands in df documents and tf
    times in this one, it adds w * (10^9 tf div (1000 tf + 8 m)), where
    w = floor(1000 ln((2N + 2) / (2 df + 1))) and m = 10 + 90 n N div L. Each
    different term of a query counts once; only scores above 0 are listed, and
    equal scores go by ``doc_id``.

    Null texts have no terms. Rows without an id take no part. Rows that repeat
    an ``item_id`` are asked as one query; rows that repeat a ``doc_id`` are
    documents of their own. Other columns are ignored. Queries are answered in
    passes of about ``pass_bytes`` of text, so any number of them is possible.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = queries.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.sort_array(F.collect_set(F.col("text").cast("string"))), " ").alias("text"))
    n_passes = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes) or 1
    found = None
    for number in range(n_passes):
        items = [tuple(row) for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_passes)) == number).orderBy("item_id").collect()]
        if items:
            answers = _answer(items, docs, k, shard_docs)
            found = answers if found is None else found.unionByName(answers)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
