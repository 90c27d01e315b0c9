"""Removes passages that already stand earlier in the corpus, word by word.

A window of ``size`` words is a repeat when the same words start earlier, in a
document with a smaller id or further up in the same one; every word that a
repeated window covers is removed.

Equal windows contain the same smallest ``ANCHOR_WORDS``-word hash at the same
place. The windows around one such anchor travel as one row, so the corpus is
shuffled once with about a row per eight words, and only anchors that occur
more than once are opened into single windows. Contexts that repeat within a
task's slice of text are settled before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from odoflow.llm.hashing import mix, text_slices, window_hashes, word_hashes

ANCHOR_WORDS = 6
# Of a window's hash, which only has to tell windows around the same anchor apart.
HASH_BYTES = 6
_BEFORE_ALL = -(1 << 63)


def _contexts(size: int):
    reach = size - ANCHOR_WORDS + 1

    def contexts(batches):
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, data, offsets in text_slices(batch.column(2)):
                words, bounds = word_hashes(data, offsets)
                windows, grams = window_hashes(words, size), window_hashes(words, ANCHOR_WORDS)
                at = np.arange(len(windows))
                owner = np.searchsorted(bounds, at, side="right") - 1
                at = at[at + size <= bounds[owner + 1]]
                if not len(at):
                    continue
                around = np.lib.stride_tricks.sliding_window_view(grams, reach)[at, ::-1]
                anchor = at + reach - 1 - np.argmin(around, axis=1)
                begins = np.ones(len(at), dtype=bool)
                begins[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
                first = np.flatnonzero(begins)
                counts = np.diff(np.append(first, len(at)))
                starts = at[first]
                owner = owner[starts]
                place, owner_id, owner_key = starts - bounds[owner], ids[row + owner], keys[row + owner]
                # The first and the last window hold all words of a context.
                same = mix(windows[starts]) + windows[starts + counts - 1] + counts.astype(np.uint64)
                order = np.lexsort((place, owner_key, owner_id, same))
                repeat = np.zeros(len(order), dtype=bool)
                repeat[order[1:]] = same[order][1:] == same[order][:-1]
                opened = windows[at[~np.repeat(repeat, counts)]].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                ends = np.append(0, np.cumsum(np.where(repeat, 0, counts * HASH_BYTES))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(repeat, mix(same), grams[anchor[first]]).view(np.int64)),
                    pa.array(owner_id), pa.array(owner_key), pa.array(place, pa.int32()),
                    pa.array(np.where(repeat, counts, 0), pa.int32()),
                    pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(opened.tobytes())])],
                    ["anchor", "order_id", "text_key", "start", "settled", "windows"])
    return contexts


def _without_repeats(size: int):
    def without(batches):
        for batch in batches:
            texts, spans = batch.column(1).to_pylist(), batch.column(2)
            n_words, n_removed, kept_texts = [], [], []
            for i, text in enumerate(texts):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                n_words.append(len(words))
                if spans[i].is_valid:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    starts, counts = (spans[i].values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + counts + size - 1, -1)
                    kept = np.cumsum(edges)[:-1] == 0
                    words = [words[j] for j in np.flatnonzero(kept)]
                n_removed.append(n_words[-1] - len(words))
                kept_texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_texts)],
                ["doc_id", "n_words", "n_removed", "kept_text"])
    return without


def remove_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for every row of ``docs(doc_id, text)``.

    ``kept_text`` joins the words that stay with single spaces. Words are runs
    of anything but ASCII white space, taken as they are. A null text has no
    words. A null ``doc_id`` comes before all others; rows that share one are
    ordered by a hash of their text, and exact copies of a whole row count as
    one document. Other columns are ignored. ``size`` is at least
    ``ANCHOR_WORDS``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumns({"order_id": F.coalesce("doc_id", F.lit(_BEFORE_ALL)), "text_key": F.xxhash64("text")})
    contexts = texts.select("order_id", "text_key", "text").mapInArrow(
        _contexts(size), "anchor long, order_id long, text_key long, start int, settled int, windows binary")
    place = F.struct("order_id", "text_key", "start")
    spread = contexts.withColumn("occurrences", F.count("*").over(Window.partitionBy("anchor")))
    last = (F.length("windows") / HASH_BYTES - 1).cast("int")
    opened = (spread.where("occurrences > 1 or settled > 0")
              .select("anchor", "order_id", "text_key", "start", "settled",
                      "windows", F.explode_outer(F.when(F.length("windows") > 0, F.sequence(F.lit(0), last))).alias("i"))
              .withColumn("window", F.substring("windows", F.col("i") * HASH_BYTES + 1, F.lit(HASH_BYTES))).drop("windows")
              .withColumn("start", F.col("start") + F.coalesce("i", F.lit(0)))
              .withColumn("earliest", F.min(place).over(Window.partitionBy("anchor", "window"))))
    repeats = (opened.where((F.col("settled") > 0) | (F.col("earliest") != place))
               .groupBy("order_id", "text_key")
               .agg(F.collect_list(F.struct("start", F.greatest("settled", F.lit(1)).alias("n"))).alias("repeats")))
    return (texts.join(repeats, ["order_id", "text_key"], "left").select("doc_id", "text", "repeats")
            .mapInArrow(_without_repeats(size), "doc_id long, n_words long, n_removed long, kept_text string"))
