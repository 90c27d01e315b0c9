"""Writes tokenised sequences in a random but reproducible training order, as binary shards.

Every sequence has a number. A keyed Feistel permutation of all possible
numbers gives it a place; places that fall outside the range are permuted again
until they fall inside (cycle-walking), so no two sequences meet and nothing has
to be sorted or counted first. Equal ranges of places are the shards. Each shard
is written in order with records of one length, so a reader can start at any
record.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from odoflow.llm.hashing import mix
from odoflow.llm.tokens import document_ids, tokenizer_folder

# Sequences that one task can number.
TASK_NUMBERS = 1 << 32
ROUNDS = 4
HEADER_BYTES = 16
ROWS_OUT = 1_000


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The place of each number below ``size`` in the permutation of that range that ``key`` names."""
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for i in range(ROUNDS):
            left, right = right, left ^ (mix(right + mix(np.array([key * ROUNDS + i], dtype=np.uint64))) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= np.uint64(size)]
    return out.astype(np.int64)


def _sequences(length: int, tasks: int, key: int, folder: str):
    def records(first: int, rows: np.ndarray):
        numbers = TaskContext.get().partitionId() * TASK_NUMBERS + first + np.arange(len(rows))
        return pa.RecordBatch.from_arrays([
            pa.array(numbers), pa.array(permuted(numbers, tasks * TASK_NUMBERS, key)),
            pa.array([row.tobytes() for row in rows], pa.binary())], ["sequence_id", "place", "ids"])

    def sequences(batches):
        done, waiting, n_waiting = 0, [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(document_ids(text.as_py(), folder).astype("<u2"))
                n_waiting += len(waiting[-1])
                if n_waiting >= ROWS_OUT * length:
                    stream = np.concatenate(waiting)
                    whole = n_waiting // length
                    yield records(done, stream[:whole * length].reshape(whole, length))
                    done, waiting, n_waiting = done + whole, [stream[whole * length:]], n_waiting % length
        if n_waiting:
            stream = np.concatenate(waiting + [np.zeros(-n_waiting % length, dtype="<u2")])
            yield records(done, stream.reshape(-1, length))
    return sequences


def write_training_order(docs: DataFrame, path: str, key: int = 0, length: int = 1024, shards: int | None = None,
                         tokenizers: str | None = None) -> None:
    """Write the token ids of all rows of ``docs(text)`` to binary shards under ``path`` in the order that ``key`` gives.

    The texts of a task follow each other, each closed by id 0, in sequences of
    ``length`` 16-bit ids; the last one is filled up with id 0. A null text is
    that closing id alone. A record holds its running number in the output
    (shard in the upper 31 bits, position in the lower 33) and its sequence id,
    both big-endian 64-bit integers, then the ids, little-endian, and a newline
    byte. ``path`` must not exist. Other columns are ignored.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    tasks = max(1, texts.rdd.getNumPartitions())
    shards = shards or tasks
    width = -(-tasks * TASK_NUMBERS // shards)
    sequences = texts.mapInArrow(_sequences(length, tasks, key, tokenizer_folder(tokenizers)),
                                 "sequence_id long, place long, ids binary")
    as_bytes = lambda number: F.unhex(F.lpad(F.hex(number), 16, "0"))
    (sequences.repartitionById(shards, F.floor(F.col("place") / width).cast("int")).sortWithinPartitions("place")
     .select(F.concat(as_bytes(F.monotonically_increasing_id()), as_bytes(F.col("sequence_id")), "ids").cast("string").alias("value"))
     .write.option("lineSep", "\n").text(path))


def read_training_order(spark, path: str, length: int = 1024) -> DataFrame:
    """``slot``, ``shard``, ``position``, ``sequence_id`` and ``ids`` of every record under ``path``.

    ``slot`` counts the records of all shards from 0 in training order.
    """
    stride = HEADER_BYTES + 2 * length + 1
    records = spark.createDataFrame(spark.sparkContext.binaryRecords(path, stride).map(lambda record: (record,)), "record binary")
    number = lambda first: F.conv(F.hex(F.substring("record", first, 8)), 16, 10).cast("long")
    rows = records.select(F.shiftright(number(1), 33).alias("shard"), number(1).bitwiseAND(F.lit((1 << 33) - 1)).alias("position"),
                          number(9).alias("sequence_id"), F.substring("record", HEADER_BYTES + 1, 2 * length).alias("ids"))
    counts = rows.groupBy("shard").agg(F.count("*").alias("n"))
    before = counts.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    # One row per shard, and shards are as few as tasks.
    return rows.join(F.broadcast(before), "shard").select((F.col("before") + F.col("position")).alias("slot"), "shard", "position", "sequence_id", "ids")
