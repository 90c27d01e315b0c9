"""Groups of near-identical documents, found through bottom-k sketches.

One hash function orders all shingles; the ``SKETCH`` smallest hashes of a
document are its sketch.

1. Documents with equal shingle sets are joined at once; one of each goes on.
2. Similar documents keep mostly the same hashes, so some run of consecutive
   hashes is the same in both sketches. Documents that share runs, directly or
   through others, form a neighbourhood, and neighbourhoods are packed into
   tasks of bounded size.
3. A task builds inverted lists of the retained hashes. The lists give the
   overlap of two sketches, the smallest hashes of both together an estimate
   of their similarity, and pairs that may be similar are compared on all
   their shingles. Documents already known to be connected are not compared.
4. A neighbourhood too large for one task is dealt into slices that all get the
   same few documents of it. Through these, near copies become connected in one
   pass; only documents outside of the largest group then meet all slices.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from odoflow.plans.components import connected_components
from odoflow.llm.hashing import mix, window_hashes
from odoflow.llm.similarity_join import shingle_sets
from odoflow.llm.staging import staged

SKETCH = 64
# Hashes that stand in this many sketches of a batch are common; the most frequent ones are kept.
COMMON_IN_BATCH = 4
MOST_COMMON = 200_000
# What a document costs a task besides its shingles, in shingles.
LOAD_OF_SET = 200
SHARED_BY_SLICES = 128
# So many of a set's candidates are compared one by one, the most promising first; if more remain, their overlaps are counted at once.
COMPARED_SINGLY = 8
# Comparing two sets takes about as long as counting so many entries of inverted lists.
ENTRIES_PER_COMPARISON = 10_000
# Texts are sent to the search only if their number out of so many belongs to a neighbourhood.
FILTER_SLOTS = 1 << 20


def run_lengths(percent: int, n_shingles: int) -> range:
    """How many consecutive hashes of a set of this size name a list; similar sets have a run of one of these lengths in common.

    Of u shingles in either set at most d = u * (100 - percent) / 100 are not in
    both, and these cut the others into at most d + 1 runs.
    """
    longest = max(1, min(3, percent // (100 - percent) - 1)) if percent < 100 else 1

    def certain(union: int) -> int:
        differing = union * (100 - percent) // 100
        return -(-(union - differing) // (differing + 1))

    unions = range(n_shingles, n_shingles * 100 // percent + 1) if n_shingles <= SKETCH else ()
    return range(min([longest, *map(certain, unions)]), longest + 1)


def _set_keys(shingles: np.ndarray) -> tuple[int, int]:
    return tuple(int(mix(x).sum(dtype=np.uint64).astype(np.int64)) for x in (shingles, ~shingles))


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = pa.array(np.cumsum([0, *map(len, values)]), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*values, np.zeros(0, dtype=np.uint64)]).view(np.int64), kind))


def _sketches(size: int):
    def sketches(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(2), size))
            kept = [s[:SKETCH] for s in sets]
            common, counts = np.unique(np.concatenate([*kept, np.zeros(0, dtype=np.uint64)]), return_counts=True)
            frequent = counts >= COMMON_IN_BATCH
            # What is common in the batch goes with its first row.
            first = [frequent.sum() * (i == 0) for i in range(len(sets))]
            ends = pa.array(np.cumsum([0, *first]), pa.int32())
            pairs = pa.StructArray.from_arrays([pa.array(common[frequent].view(np.int64)), pa.array(counts[frequent])], ["hash", "n"])
            keys = [_set_keys(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 *[pa.array([key[i] for key in keys], pa.int64()) for i in (0, 1)], _lists(kept, pa.int64()),
                 pa.ListArray.from_arrays(ends, pairs)],
                ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "sketch", "common"])
    return sketches


def _runs(percent: int, common: np.ndarray):
    """A row ``(run, a, null)`` per run of a batch's sketches and direct links ``(a, a, b)`` between sets of the batch that share one.

    Runs of common hashes only are left out where a large set has enough others.
    """
    def runs(batches):
        for batch in batches:
            names, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
            for owner, n, sketch in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                hashes = sketch.values.to_numpy().view(np.uint64)
                rare = common[np.searchsorted(common, hashes) - len(common)] != hashes if len(common) else np.ones(len(hashes), dtype=bool)
                for length in run_lengths(percent, n):
                    found = window_hashes(hashes, length) + np.uint64(length)
                    if n > SKETCH and 2 * rare.sum() >= len(rare):
                        found = found[np.convolve(rare, np.ones(length), "valid") > 0]
                    names.append(found)
                    owners.append(np.full(len(found), owner))
            names, owners = np.concatenate(names).view(np.int64), np.concatenate(owners)
            _, first, number = np.unique(names, return_index=True, return_inverse=True)
            linked = np.unique(np.stack([owners, owners[first][number]], axis=1), axis=0)
            linked = linked[linked[:, 0] != linked[:, 1]]
            first = np.sort(first)
            a = np.concatenate([owners[first], linked[:, 0]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([names[first], linked[:, 0]])), pa.array(a),
                 pa.array(np.concatenate([owners[first], linked[:, 1]]), mask=np.arange(len(a)) < len(first))], ["run", "a", "b"])
    return runs


def estimated_similarity(one: np.ndarray, other: np.ndarray) -> float:
    """The share of hashes in both sketches among the ``SKETCH`` smallest of the two sets' union."""
    merged = np.sort(np.concatenate([one, other]), kind="stable")
    twice = np.flatnonzero(merged[1:] == merged[:-1])
    distinct = len(merged) - len(twice)
    return np.count_nonzero(twice - np.arange(len(twice)) < SKETCH) / min(SKETCH, distinct)


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


class InvertedLists:
    """For each hash in ``sets``, the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        lists = np.cumsum(np.diff(hashes, prepend=hashes[0] ^ np.uint64(1)) != 0) - 1
        self.posts = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])[order]
        self.starts = np.searchsorted(lists, np.arange(lists[-1] + 2))
        self.number = np.empty(len(order), dtype=np.int32)
        self.number[order] = lists
        self.ends = np.cumsum([0, *map(len, sets)])

    def of(self, i: int) -> np.ndarray:
        """The lists that set ``i`` stands in."""
        return self.number[self.ends[i]:self.ends[i + 1]]

    def entries(self, lists: np.ndarray) -> int:
        return int((self.starts[lists + 1] - self.starts[lists]).sum())

    def overlaps(self, lists: np.ndarray) -> np.ndarray:
        """How many of ``lists`` each set stands in."""
        found = [self.posts[start:end] for start, end in zip(self.starts[lists].tolist(), self.starts[lists + 1].tolist())]
        return np.bincount(np.concatenate(found), minlength=len(self.ends) - 1)


def linked_pairs(sets: list[np.ndarray], asks: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar ``sets`` of which at least one ``asks`` and that are not in one ``group`` yet."""
    group, links = group.copy(), []
    sketches = [s[:SKETCH] for s in sets]
    sizes = np.array([len(s) for s in sets])
    # Six standard deviations of an estimate from so many hashes.
    least = max(0.0, percent / 100 - 6 * math.sqrt(percent * (100 - percent)) / 100 / math.sqrt(SKETCH))
    index, full = InvertedLists(sketches), None

    def link(i: int, j: int) -> None:
        links.append((i, j))
        group[group == group[i]] = group[j]

    def compare(i: int, j: int) -> None:
        if group[i] != group[j] and estimated_similarity(sketches[i], sketches[j]) >= least and similar(sets[i], sets[j], percent):
            link(i, j)

    # Near copies stand next to each other in most of their lists.
    posts = index.posts.astype(np.int64)
    same_list = np.ones(len(posts) - 1, dtype=bool)
    same_list[index.starts[1:-1] - 1] = False
    beside = np.flatnonzero(same_list & (asks[posts[1:]] | asks[posts[:-1]]))
    pairs, times = np.unique(posts[beside] * len(sets) + posts[beside + 1], return_counts=True)
    for pair in pairs[times * 4 >= SKETCH]:
        compare(*divmod(int(pair), len(sets)))

    # Members of the largest group are found by the others, and lists within one group have nothing more to tell.
    if asks.all():
        asks = group != np.bincount(group).argmax()
    of_post = group[posts]
    mixed = np.minimum.reduceat(of_post, index.starts[:-1]) != np.maximum.reduceat(of_post, index.starts[:-1])
    places = np.arange(len(sets))
    for query in np.flatnonzero(asks):
        lists = index.of(query)
        lists = lists[mixed[lists]]
        if len(lists) == 0:
            continue
        overlaps = index.overlaps(lists)
        # Lists left out hold only this set's own group.
        near = np.flatnonzero(
            (overlaps > 0) & (group != group[query]) & (~asks | (places < query))
            & (overlaps >= least * np.minimum(SKETCH, np.maximum(sizes, sizes[query])))
            & (100 * np.minimum(sizes, sizes[query]) >= percent * np.maximum(sizes, sizes[query])))
        near = near[np.argsort(-overlaps[near], kind="stable")]
        for other in near[:COMPARED_SINGLY]:
            compare(int(query), int(other))
        near = near[COMPARED_SINGLY:]
        near = near[group[near] != group[query]]
        if len(near) > COMPARED_SINGLY:
            full = full or InvertedLists(sets)
            if full.entries(full.of(query)) < len(near) * ENTRIES_PER_COMPARISON:
                shared = full.overlaps(full.of(query))[near]
                for other in near[100 * shared >= percent * (sizes[query] + sizes[near] - shared)]:
                    if group[other] != group[query]:
                        link(int(query), int(other))
                continue
        for other in near:
            compare(int(query), int(other))
    return links


def _search(size: int, percent: int):
    def search(table: pa.Table) -> pa.Table:
        rows = {}
        for i, (node, asks) in enumerate(zip(table["node"].to_pylist(), table["asks"].to_pylist())):
            if node not in rows or asks:
                rows[node] = i
        table = table.take(sorted(rows.values()))
        nodes, asks = table["node"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False)
        sets = list(shingle_sets(table["text"].combine_chunks(), size))
        _, group = np.unique(table["known"].to_numpy(), return_inverse=True)
        links = linked_pairs(sets, asks, group, percent) if len(sets) > 1 and asks.any() else []
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.int64()), "b": pa.array([nodes[j] for _, j in links], pa.int64())})
    return search


def _numbers(n) -> F.Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))


def _find_links(texts: DataFrame, placed: DataFrame, size: int, percent: int, block: int) -> DataFrame:
    """Links ``(a, b)`` within the neighbourhoods of ``placed(node, component, doc_id, text_key, load)``."""
    def search(dealt: DataFrame) -> DataFrame:
        rows = dealt.select("doc_id", "text_key", "node", "known", "asks", "area", "part", "other")
        slot = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(FILTER_SLOTS)).alias("slot")
        wanted = texts.select("*", slot).join(F.broadcast(rows.select(slot).distinct()), "slot", "left_semi")
        return (wanted.join(rows, wanted["doc_id"].eqNullSafe(rows["doc_id"]) & (wanted["text_key"] == rows["text_key"]))
                .select("area", "part", "other", "node", "known", "asks", "text")
                .groupBy("area", "part", "other").applyInArrow(_search(size, percent), "a long, b long"))

    loads = placed.groupBy("component").agg(F.sum("load").alias("total"))
    placed = staged(placed.join(loads, "component").withColumn("slices", F.ceil(2 * F.col("total") / block)), "neighbourhoods")
    small, large = placed.where(F.col("total") <= block), placed.where(F.col("total") > block)
    load, n_large = placed.agg(F.coalesce(F.sum(F.when(F.col("total") <= block, F.col("load"))), F.lit(0)),
                               F.count_if(F.col("total") > block)).first()
    none = F.lit(-1).cast("long")
    tasks = small.withColumns({"area": none, "part": F.pmod(F.xxhash64("component"), F.lit(-(-2 * load // block) or 1)), "other": none})
    if not n_large:
        return search(tasks.withColumns({"known": F.col("node"), "asks": F.lit(True)}))

    own = F.pmod(F.xxhash64("node"), F.col("slices"))
    some = F.row_number().over(Window.partitionBy("component").orderBy(F.xxhash64("node", F.lit(1)), "node"))
    shared = large.withColumn("place", some).where(F.col("place") <= SHARED_BY_SLICES).drop("place")
    sliced = large.withColumn("part", own).unionByName(shared.withColumn("part", _numbers(F.col("slices"))))
    tasks = tasks.unionByName(sliced.withColumns({"area": F.col("component"), "other": none}))
    found = staged(search(tasks.withColumns({"known": F.col("node"), "asks": F.lit(True)})), "links-within-slices")

    groups = connected_components(found).withColumnRenamed("component", "group")
    large = staged(large.join(groups, "node", "left").withColumn("known", F.coalesce("group", "node")).drop("group"), "sliced-groups")
    by_group = large.groupBy("component", "known").agg(F.sum("load").alias("load"))
    largest = by_group.groupBy("component").agg(F.max_by("known", F.struct("load", "known")).alias("largest"),
                                                (F.sum("load") - F.max("load")).alias("others"))
    large = large.join(largest.where("others > 0"), "component").withColumn("askers", F.ceil(2 * F.col("others") / block))
    asking = large.where("known <> largest").withColumns(
        {"part": F.pmod(F.xxhash64("node"), F.col("askers")), "other": _numbers(F.col("slices")), "asks": F.lit(True)})
    asked = large.withColumns({"part": _numbers(F.col("askers")), "other": own, "asks": F.lit(False)})
    return found.unionByName(search(asking.unionByName(asked).withColumn("area", F.col("component"))))


def sketch_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, block: int = 4_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles (A-Z as a-z; all words as one shingle, if there are
    fewer) is at least ``percent`` / 100. ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` tells whether it is the row's
    own. Candidates come from sketches, but every link is confirmed on the full
    sets; the chance to miss a link of two sets above the limit is below 1 in
    10^10 from 80 percent on.

    Null and blank texts have no shingles and are linked with nothing. Rows that
    repeat a ``doc_id`` each give a row of their own. A null ``doc_id`` names a
    component only if it has no other id; such rows are never ``kept``. An empty
    table gives no rows, and other columns are ignored. ``block`` bounds the
    shingles that one search task holds.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                        F.col("text").cast("string").alias("text"))
    described = staged(texts.mapInArrow(_sketches(size), "doc_id long, text_key long, n_shingles long, set_a long, set_b long,"
                                                         " sketch array<long>, common array<struct<hash: long, n: long>>")
                       .withColumn("node", F.monotonically_increasing_id()), "sketches")
    one = F.min_by(F.struct("node", "doc_id", "text_key", "n_shingles"), "node")
    sets = staged(described.where("n_shingles > 0").groupBy("set_a", "set_b").agg(one.alias("one"), F.min("doc_id").alias("first_id"))
                  .select("set_a", "set_b", "first_id", "one.*"), "distinct-sketches")

    # At most MOST_COMMON hashes; links don't depend on which they are.
    common = (described.select(F.inline("common")).groupBy("hash").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "hash")
              .limit(MOST_COMMON).select("hash").toPandas()["hash"].to_numpy(dtype=np.int64))
    # Here set_a names a set; should two sets share it, their neighbourhoods are merely searched together.
    runs = described.select("set_a", "n_shingles", "sketch").mapInArrow(_runs(percent, np.sort(common.view(np.uint64))),
                                                                        "run long, a long, b long")
    first = F.min(F.when(F.col("b").isNull(), F.col("a"))).over(Window.partitionBy("run"))
    near = connected_components(runs.select("a", F.coalesce("b", first).alias("b")))
    placed = near.join(sets, near["node"] == sets["set_a"]).select(
        sets["node"], "component", "doc_id", "text_key", (F.col("n_shingles") + LOAD_OF_SET).alias("load"))

    groups = connected_components(_find_links(texts, placed, size, percent, block))
    named = groups.join(sets.select("node", "first_id"), "node")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    of_set = (sets.select("set_a", "set_b", "node", "first_id").join(groups.join(smallest, "component"), "node", "left")
              .select("set_a", "set_b", F.coalesce("smallest", "first_id").alias("component_id")))
    rows = described.select("doc_id", "n_shingles", "set_a", F.when(F.col("n_shingles") > 0, F.col("set_b")).alias("set_b"))
    component = F.coalesce("component_id", "doc_id")
    return rows.join(of_set, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"))
