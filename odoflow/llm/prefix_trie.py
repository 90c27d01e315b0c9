"""Node table of the trie that conversations with common beginnings form.

Every prefix of a conversation is named by a digest chained over its turns, so
equal prefixes have equal digests wherever they stand. A first aggregate counts
the conversations of each prefix. What a whole subtree adds up to is then found
in shards: conversations are read in windows of bounded size, deepest turn
first. A window gives every distinct prefix a slot by a minimal perfect hash
(the digest stored in the slot proves a match), scatters the counts into flat
arrays and adds them up through the parents' slots in order of depth. As sums,
the windows' partial results are merged by one more aggregate, so neither a
first turn that a third of all conversations share nor a very long
conversation has to fit into one task.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from odoflow.llm.hashing import mix
from odoflow.llm.staging import staged

ROOT = b"\x01" * 16
ABOVE_ROOT = bytes(16)
WINDOW_ROWS = 1_000_000
# So many conversation ids are joined into one piece of text before it is hashed.
IDS_PER_PIECE = 1_024

_PATHS = "conv_id long, depth int, node binary, parent binary, words long, ends boolean"
_SUMS = ["n_children", "n_leaves", "saved_tokens"]


def _chain(batches):
    """The prefixes of each conversation; turns come in order, a null digest only says that the conversation exists."""
    last = None
    for batch in batches:
        rows = []
        for conv, digest, words in zip(*(column.to_pylist() for column in batch.columns)):
            if last is None or last[0] != conv:
                if last:
                    rows.append((*last, True))
                last = (conv, 0, ROOT, ABOVE_ROOT, 0)
            if digest is not None:
                rows.append((*last, False))
                last = (conv, last[1] + 1, blake2b(last[2] + digest, digest_size=16).digest(), last[2], words)
        yield _table(rows)
    if last:
        yield _table([(*last, True)])


def _table(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    columns = list(zip(*rows)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["conv_id", "depth", "node", "parent", "words", "ends"])


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys, shape (n, 2), that knows its keys.

    On each level, keys that no other key meets get the next free slots; the
    others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.keys = [], np.empty_like(keys)
        given = 0
        while len(keys):
            place = self._place(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(place, minlength=2 * len(keys)) == 1
            slots = given + np.cumsum(alone) - 1
            self.levels.append((alone, slots))
            settled = alone[place]
            self.keys[slots[place[settled]]] = keys[settled]
            given += int(settled.sum())
            keys = keys[~settled]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(size)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key, or -1 for a key that the table doesn't hold."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (alone, slots) in enumerate(self.levels):
            place = self._place(keys[left], level, len(alone))
            settled = alone[place]
            found[left[settled]] = slots[place[settled]]
            left = left[~settled]
        known = found >= 0
        found[known] = np.where((self.keys[found[known]] == keys[known]).all(axis=1), found[known], -1)
        return found


def _add_up(nodes, parents, depths, counts, carried, carried_counts):
    """Sums over the subtrees within one window, and what belongs to parents outside of it.

    ``counts`` holds a row's children, leaves and saved tokens; the first are
    the parent's and go up one step, the others go all the way.
    """
    order = np.lexsort((nodes[:, 1], nodes[:, 0]))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (nodes[order][1:] != nodes[order][:-1]).any(axis=1)
    one_of_each = order[new]
    table = SlotTable(nodes[one_of_each])
    of_row, of_distinct = table.slots(nodes), table.slots(nodes[one_of_each])
    total = np.zeros((len(one_of_each), 3), dtype=np.int64)
    np.add.at(total[:, 1:], of_row, counts[:, 1:])
    up, depth = np.empty(len(total), dtype=np.int64), np.empty(len(total), dtype=np.int64)
    above = np.empty_like(table.keys)
    up[of_distinct], depth[of_distinct] = table.slots(parents[one_of_each]), depths[one_of_each]
    above[of_distinct] = parents[one_of_each]
    children = np.bincount(of_row, weights=counts[:, 0], minlength=len(total)).astype(np.int64)

    waiting = table.slots(carried)
    np.add.at(total, waiting[waiting >= 0], carried_counts[waiting >= 0])
    by_depth = np.argsort(-depth, kind="stable")
    for step in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        inside = step[up[step] >= 0]
        np.add.at(total[:, 1:], up[inside], total[inside, 1:])
        np.add.at(total[:, 0], up[inside], children[inside])
    outside = (up < 0) & (depth > 0)
    left = waiting < 0
    return (table.keys, total, np.concatenate([carried[left], above[outside]]),
            np.concatenate([carried_counts[left], np.column_stack([children, total[:, 1:]])[outside]]))


def _subtrees(window_rows: int):
    def digests(column) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), dtype="<u8").reshape(-1, 2)

    def windows(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= window_rows:
                yield pa.Table.from_batches(held)
                held, n = [], 0
        if n:
            yield pa.Table.from_batches(held)

    def subtrees(batches):
        carried, carried_counts = np.zeros((0, 2), dtype="<u8"), np.zeros((0, 3), dtype=np.int64)
        for rows in windows(batches):
            counts = np.column_stack([rows[name].to_numpy() for name in _SUMS])
            keys, total, carried, carried_counts = _add_up(
                digests(rows["node"]), digests(rows["parent"]), rows["depth"].to_numpy(), counts, carried, carried_counts)
            used = total.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key.tobytes() for key in keys[used]], pa.binary()), *map(pa.array, total[used].T)], ["node", *_SUMS])
    return subtrees


def _hash_pieces(batches):
    """SHA-256 of each node's pieces of text, comma-joined; the pieces come in order."""
    node, running = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = key, sha256(piece.encode())
            else:
                running.update(b"," + piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())],
                                         ["node", "ends_sha256"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    A node of depth d stands for a sequence of d turns, compared by role and
    text; the root (depth 0) has none. Columns: ``conv_id``, the smallest
    conversation that starts like this; ``depth``; ``parent_conv_id``, the same
    of the node one turn shorter (null for the root); ``n_convs``, the
    conversations that start like this; ``n_children``; ``n_leaves``, the nodes
    without children in the subtree, itself included; ``saved_tokens``, the
    words that a cache of shared beginnings saves in the subtree: for each
    node, the words of its last turn for every conversation but one; and
    ``ends_sha256``, a hash of the ids of the conversations that end here.

    Turns are ordered by ``turn``, null first, equal ones by their contents. A
    null role or text counts as empty, repeated rows are turns of their own,
    and rows without a ``conv_id`` take no part. ``conversations`` may name
    further ids (``conv_id``) that count even without a turn. Without any
    conversation there are no nodes. Other columns are ignored. A task holds
    about ``window_rows`` turns at a time.
    """
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    told = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("is_turn"), "turn",
        F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        told = told.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("is_turn")),
                                allowMissingColumns=True)
    paths = staged(told.where("conv_id is not null").repartition("conv_id")
                   .sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "digest")
                   .select("conv_id", "digest", "words").mapInArrow(_chain, _PATHS), "prefixes")
    nodes = staged(paths.groupBy("node", "parent", "depth", "words").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.count_if("ends").alias("n_ends")), "prefix-nodes")

    # A node's own figures stand once, at its smallest conversation; that conversation's other rows lead up to the root.
    own = nodes.select("conv_id", "depth", "node", "parent", F.when(F.col("depth") > 0, 1).otherwise(0).cast("long").alias("n_children"),
                       (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    first_own = own.groupBy("conv_id").agg(F.min("depth").alias("from_depth"))
    leading = paths.join(first_own, "conv_id").where("depth < from_depth").select(
        "conv_id", "depth", "node", "parent", *[F.lit(0).cast("long").alias(name) for name in _SUMS])
    sums = (own.unionByName(leading).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))
            .mapInArrow(_subtrees(window_rows), "node binary, n_children long, n_leaves long, saved_tokens long")
            .groupBy("node").agg(*[F.sum(name).alias(name) for name in _SUMS]))

    pieces = (paths.where("ends").groupBy("node", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
            .mapInArrow(_hash_pieces, "node binary, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    no_sum = [F.coalesce(name, F.lit(0)).alias(name) for name in _SUMS]
    return (nodes.join(sums, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", *no_sum,
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
