"""Groups of near-identical documents: an exact Jaccard self-join on word shingles.

1. Every document becomes a set of hashed shingles; equal sets are joined at
   once and only one document of each stays in the search.
2. A set is cut into slightly more hash ranges ("segments") than two linked
   sets can differ in, so linked sets share a whole segment. Documents that
   share segments, directly or through others, form a neighbourhood.
3. Neighbourhoods are packed into blocks of bounded size. Each block builds
   inverted lists and answers a T-occurrence query per document with
   DivideSkip: the short lists are merged and counted, the long ones only
   probed, and documents that reach the required overlap are linked.
4. Connected components over these links give the groups.

A neighbourhood too large for one block is dealt into slices by size, and every
pair of slices whose sizes allow links is searched in a task of its own. Documents already known to be
connected are not compared again.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from odoflow.plans.components import connected_components
from odoflow.llm.hashing import mix, text_slices, window_hashes, word_hashes
from odoflow.llm.staging import staged, unused_name

# Shingles in this many sets of one batch are common, and the most frequent of
# them are kept: a segment made of common shingles says little about a text.
COMMON_IN_BATCH = 4
MOST_COMMON = 500_000
# DivideSkip's weight of a merged entry against a probe.
SKIP_WEIGHT = 0.01
# With many candidates, merging the long lists too takes less time than this much for each probe.
PROBE_WEIGHT = 20


def shingle_sets(texts: pa.Array, size: int):
    """The sorted distinct shingle hashes of each text (all its words as one, if fewer than ``size``)."""
    for _, data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets, fold_case=True)
        shingles = window_hashes(words, size)
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - begin >= size:
                yield np.unique(shingles[begin:end - size + 1])
            else:
                yield window_hashes(words[begin:end], end - begin) if end > begin else shingles[:0]


@lru_cache(maxsize=None)
def _levels(percent: int, largest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, int]]]:
    """Size classes and, for each, the edges of its segments and how many of them linked sets must share.

    The smaller of two linked sets lies in the same class as the larger or in
    the one below; the smaller one's class tells how they are cut.
    """
    starts, cuts, start = [], [], 1
    while True:
        top = start * 100 // percent
        differing = top * (100 - percent) // percent
        spare = 1 + differing // 8
        parts = differing + spare
        edges = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
        starts.append(start)
        cuts.append((edges, spare))
        if start > largest:
            return np.array(starts), cuts
        start = top + 1


def segment_hashes(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Hashes of the segments of one set, cut for its own size class and for the one below.

    Segments without any shingle outside ``common`` (sorted) are left out unless
    the set has so many of them that nothing else might match; as the same rule
    holds for both sets of a pair, no link depends on what counts as common.
    """
    if not len(shingles):
        return shingles
    starts, cuts = _levels(percent, 1 << (len(shingles).bit_length() + 1))
    own = int(np.searchsorted(starts, len(shingles), side="right")) - 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
    rare = np.concatenate([[0], np.cumsum(common[np.searchsorted(common, shingles) - len(common)] != shingles)
                           if len(common) else np.arange(1, len(shingles) + 1)])
    found = []
    for level in range(max(0, own - 1), own + 1):
        edges, spare = cuts[level]
        bounds = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        telling = rare[bounds[1:]] > rare[bounds[:-1]]
        keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + mix(np.arange(len(telling), dtype=np.uint64)
                                                              + np.uint64(level << 32)))
        found.append(keys if (~telling).sum() >= spare else keys[telling])
    return np.concatenate(found)


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(shingles).sum(dtype=np.uint64).astype(np.int64))


def _describe(size: int):
    def describe(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(2), size))
            common, counts = np.unique(np.concatenate([*sets, np.zeros(0, dtype=np.uint64)]), return_counts=True)
            common, counts = common[counts >= COMMON_IN_BATCH].view(np.int64), counts[counts >= COMMON_IN_BATCH]
            # What is common in the batch goes with its first row.
            pairs = pa.StructArray.from_arrays([pa.array(common), pa.array(counts)], ["shingle", "n"])
            ends = pa.array([0] + [len(common)] * len(sets), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_key(s) for s in sets], pa.int64()), pa.array([_set_key(~s) for s in sets], pa.int64()),
                pa.ListArray.from_arrays(ends, pairs)], ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "common"])
    return describe


def _segment_rows(size: int, percent: int, common: np.ndarray):
    """One row (key, a) per segment and batch, and direct links (a, b) between the batch's sets that share one.

    Rows keep the order of the texts: neighbouring rows of one set compress well.
    """
    def rows(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), size))
            segments = [segment_hashes(s, percent, common) for s in sets]
            if not sum(map(len, segments)):
                continue
            keys = np.concatenate(segments).view(np.int64)
            owner = np.repeat(np.array([_set_key(s) for s in sets], dtype=np.int64), [len(s) for s in segments])
            order = np.lexsort((owner, keys))
            first = np.ones(len(keys), dtype=bool)
            first[1:] = keys[order][1:] != keys[order][:-1]
            roots = owner[order[first]][np.cumsum(first) - 1]
            linked = np.stack([owner[order], roots], axis=1)
            linked = np.unique(linked[linked[:, 0] != linked[:, 1]], axis=0)
            sent = np.sort(order[first])
            no_link = np.arange(len(sent) + len(linked)) < len(sent)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([keys[sent], linked[:, 0]])), pa.array(np.concatenate([owner[sent], linked[:, 0]])),
                pa.array(np.concatenate([owner[sent], linked[:, 1]]), mask=no_link)], ["key", "a", "b"])
    return rows


def linked_pairs(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links among ``sets`` that connect all that are connected: T-occurrence search with DivideSkip.

    ``sides`` is 0 throughout, or tells two slices (0 and 1) apart of which
    only pairs across are wanted.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(tokens, kind="stable")
    changes = np.ones(len(tokens), dtype=bool)
    changes[1:] = tokens[order][1:] != tokens[order][:-1]
    starts = np.flatnonzero(changes)
    lengths = np.diff(np.append(starts, len(tokens)))
    number = np.empty(len(tokens), dtype=np.int64)
    number[order] = np.cumsum(changes) - 1
    posts = owner[order]
    entries = (np.cumsum(changes) - 1) * n + posts
    across = bool(sides.any())
    group = np.arange(n)
    ends = np.cumsum(sizes)
    links = []

    def listed(chosen: np.ndarray) -> np.ndarray:
        """The sets in the chosen lists, one after the other."""
        spans = lengths[chosen]
        return posts[np.repeat(starts[chosen] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())]

    for query in range(n):
        lists = number[ends[query] - sizes[query]:ends[query]]
        lists = lists[lengths[lists] > 1]
        least = -(-sizes[query] * percent // 100)
        if len(lists) < least or across and not sides[query]:
            continue
        lists = lists[np.argsort(-lengths[lists], kind="stable")]
        n_long = min(least - 1, int(least / (SKIP_WEIGHT * np.log2(lengths[lists[0]]) + 1)))
        long, short = lists[:n_long], lists[n_long:]
        counts = np.bincount(listed(short), minlength=n)
        wanted = counts >= max(1, least - n_long)
        wanted &= (sides == 0) if across else (np.arange(n) < query)
        wanted &= (group != group[query]) & (sizes * 100 >= sizes[query] * percent) & (sizes * percent <= 100 * sizes[query])
        others = np.flatnonzero(wanted)
        if len(others) * len(long) * PROBE_WEIGHT < lengths[long].sum():
            probes = long[:, None] * n + others
            at = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
            shared = counts[others] + np.count_nonzero(entries[at] == probes, axis=0)
        else:
            shared = (counts + np.bincount(listed(long), minlength=n))[others]
        for other in others[100 * shared >= percent * (sizes[query] + sizes[others] - shared)]:
            if group[other] != group[query]:
                links.append((query, int(other)))
                group[group == group[query]] = group[other]
    return links


def _search(size: int, percent: int):
    def search(table: pa.Table) -> pa.Table:
        node, seen = table["node"].to_numpy(), set()
        keys = table["set_a"].to_numpy()
        sets, nodes, sides = [], [], []
        for i, shingles in enumerate(shingle_sets(table["text"].combine_chunks(), size)):
            if _set_key(shingles) == keys[i] and node[i] not in seen:
                seen.add(node[i])
                sets.append(shingles)
                nodes.append(node[i])
                sides.append(table["side"][i].as_py())
        lone_side = table["low"][0] != table["high"][0] and len(set(sides)) < 2
        links = [] if lone_side or not sets else linked_pairs(sets, np.array(sides), percent)
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.int64()),
                         "b": pa.array([nodes[j] for _, j in links], pa.int64())})
    return search


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80,
                          block_shingles: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``text_key`` and ``group`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles (A-Z as a-z) is at least ``percent`` / 100;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and
    blank texts have no shingles and are linked with nothing. Rows that repeat
    a ``doc_id`` each give a row; ``text_key``, a hash of the text, tells them
    apart, and ``group`` is a number that only linked rows share. A null
    ``doc_id`` never names a component that has another one. Other columns are
    ignored. ``block_shingles`` bounds
    what one search task holds.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                        F.col("text").cast("string").alias("text"))
    described = staged(texts.mapInArrow(_describe(size), "doc_id long, text_key long, n_shingles long, set_a long, set_b long,"
                                                         " common array<struct<shingle: long, n: long>>")
                       .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    rows = described.drop("common")
    sets = staged(rows.where("n_shingles > 0").groupBy("set_a", "set_b")
                  .agg(F.min_by(F.struct("node", "doc_id", "n_shingles"), "node").alias("kept"),
                       F.min("doc_id").alias("first_id"))
                  .select("set_a", "set_b", "first_id", "kept.*"), "distinct-sets")

    # Here set_a names a set; should two sets share it, their neighbourhoods are merely searched together.
    common = (described.select(F.inline("common")).groupBy("shingle").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").toPandas()["shingle"].to_numpy(dtype=np.int64))
    shared = texts.select("text").mapInArrow(_segment_rows(size, percent, np.sort(common.view(np.uint64))),
                                             "key long, a long, b long")
    lowest = F.min(F.when(F.col("b").isNull(), F.col("a"))).over(Window.partitionBy("key"))
    near = connected_components(shared.select("a", F.coalesce("b", lowest).alias("b")))

    placed = near.join(sets, near["node"] == sets["set_a"]).select(
        sets["node"], "component", "doc_id", "set_a", "n_shingles")
    # Linked sets lie in the same band of sizes or in neighbouring ones.
    band = F.floor(F.log("n_shingles") / F.lit(math.log(100 / percent) * 1.000001))
    placed = placed.withColumn("band", band)
    slices = (placed.groupBy("component", "band").agg(F.sum("n_shingles").alias("weight"))
              .groupBy("component").agg(F.sum("weight").alias("weight"), F.max("weight").alias("heaviest"))
              .select("component", (F.col("weight") > block_shingles).alias("large"),
                      F.ceil(F.col("heaviest") / F.lit(block_shingles)).alias("slices")))
    n_packs = max(1, -(-(placed.agg(F.sum("n_shingles")).first()[0] or 0) // (block_shingles // 2)))
    dealt = placed.join(slices, "component")
    # A slice meets all slices of its own and the neighbouring bands: as the first of the pair (side 0) or the second (1).
    first = (F.col("band") - 1) * F.col("slices")
    dealt = dealt.withColumn("slice", F.col("band") * F.col("slices") + F.pmod(F.xxhash64("node"), F.col("slices"))).withColumn(
        "other", F.explode(F.when(F.col("large"), F.sequence(first, first + 3 * F.col("slices") - 1)).otherwise(F.array("slice"))))
    low, high = F.least("slice", "other"), F.greatest("slice", "other")
    blocks = dealt.select(
        "node", "doc_id", "set_a",
        F.when(F.col("large"), F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(n_packs))).alias("block"),
        F.when(F.col("large"), low).otherwise(-9).alias("low"), F.when(F.col("large"), high).otherwise(-9).alias("high"),
        (F.col("slice") > F.col("other")).cast("int").alias("side"))
    found = (texts.join(blocks, texts["doc_id"].eqNullSafe(blocks["doc_id"]))
             .select("block", "low", "high", "side", "node", "set_a", "text")
             .groupBy("block", "low", "high").applyInArrow(_search(size, percent), "a long, b long"))

    groups = connected_components(found)
    named = sets.select("node", "first_id").join(groups, "node")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = (sets.select("set_a", "set_b", "first_id", "node").join(groups.join(smallest, "component"), "node", "left")
              .select("set_a", "set_b", F.coalesce("component_id", "first_id").alias("component_id"),
                      F.coalesce("component", "node").alias("group")))
    return (rows.withColumn("set_b", F.when(F.col("n_shingles") > 0, F.col("set_b"))).join(of_set, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key",
                    F.coalesce("group", rows["node"]).alias("group")))


def keep_one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of every group of near duplicates, the one with the smallest ``doc_id``."""
    kept = near_duplicate_groups(docs, **options).groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("kept"))
    names = [unused_name(docs, "id_or_none"), unused_name(docs, "text_key")]
    key = dict(zip(names, [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.xxhash64("text")]))
    chosen = kept.select(F.coalesce("kept.doc_id", F.lit(-1)).alias(names[0]), F.col("kept.text_key").alias(names[1]))
    return docs.withColumns(key).join(chosen, names, "left_semi").dropDuplicates(names).drop(*names)
