"""Packs documents into fixed-length training sequences with the sum-of-squares rule.

Each task packs its documents online. Whole windows of a long document fill
sequences of their own; the rest of it goes to the fill level that keeps the
sum of squared counts of partly filled sequences smallest, tracked in an array
by level. That rule leaves gaps of many sizes, so that later pieces find one
that fits. A task holds back just enough of its latest pieces to fill all open
gaps at the end by cutting them, and so pads one sequence at most.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from odoflow.llm.tokens import document_ids, tokenizer_folder

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
ROWS_OUT = 2_000


class SequencePacker:
    """Assigns pieces to sequences of ``size`` tokens; sequence ids count up from ``first_id``."""

    def __init__(self, size: int, first_id: int = 0):
        self.size = size
        self.next_id = first_id
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]
        self.gaps = 0
        self.held: deque = deque()
        self.held_tokens = 0

    def new(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def level_for(self, length: int) -> int:
        """The fill level to put a piece on (0: a new sequence); the fullest among equals."""
        levels = self.size - length
        cost = 2 * (self.counts[length:] - self.counts[:levels + 1]) + 2
        cost[0] = 2 * self.counts[length] + 1
        cost[levels] = 1 - 2 * self.counts[levels] if levels else 0
        usable = self.counts[:levels + 1] > 0
        usable[0] = True
        cost[~usable] = np.iinfo(np.int64).max
        return levels - int(np.argmin(cost[::-1]))

    def place(self, length: int) -> tuple[int, int]:
        """Sequence id and offset for a piece shorter than a sequence."""
        level = self.level_for(length)
        if level:
            sequence = self.open[level].pop()
            self.counts[level] -= 1
        else:
            sequence = self.new()
            self.gaps += self.size
        self.gaps -= length
        if level + length < self.size:
            self.open[level + length].append(sequence)
            self.counts[level + length] += 1
        return sequence, level

    def add(self, doc_id, ids: np.ndarray):
        """Pieces (doc_id, start, length, doc_tokens, sequence_id, offset, ids) that are settled by now."""
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield doc_id, start, self.size, len(ids), self.new(), 0, ids[start:start + self.size]
        if whole < len(ids):
            self.held.append((doc_id, whole, len(ids), ids[whole:].copy()))
            self.held_tokens += len(ids) - whole
        while self.held and self.held_tokens - len(self.held[0][3]) >= self.gaps + self.size:
            doc_id, start, total, rest = self.held.popleft()
            self.held_tokens -= len(rest)
            yield doc_id, start, len(rest), total, *self.place(len(rest)), rest

    def finish(self):
        """Fills the gaps, fullest sequences first, with the pieces held back, then new sequences."""
        gaps = [(level, sequence) for level in range(self.size - 1, 0, -1) for sequence in self.open[level]]
        gaps.reverse()
        level, sequence = gaps.pop() if gaps else (0, None)
        for doc_id, start, total, rest in self.held:
            while len(rest):
                sequence = self.new() if sequence is None else sequence
                part, rest = rest[:self.size - level], rest[self.size - level:]
                yield doc_id, start, len(part), total, sequence, level, part
                start, level = start + len(part), level + len(part)
                if level == self.size:
                    level, sequence = gaps.pop() if gaps else (0, None)


def _record_batch(pieces: list) -> pa.RecordBatch:
    columns = list(zip(*pieces))
    return pa.RecordBatch.from_arrays(
        [pa.array(values, pa.int64()) for values in columns[:6]] + [pa.array([x.tobytes() for x in columns[6]], pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def _pack(size: int, folder: str):
    def pack(batches):
        packer, pieces = SequencePacker(size, TaskContext.get().partitionId() << 33), []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                pieces.extend(packer.add(doc_id.as_py(), document_ids(text.as_py(), folder)))
                if len(pieces) >= ROWS_OUT:
                    yield _record_batch(pieces)
                    pieces = []
        pieces.extend(packer.finish())
        for first in range(0, len(pieces), ROWS_OUT):
            yield _record_batch(pieces[first:first + ROWS_OUT])
    return pack


def pack_documents(docs: DataFrame, size: int = 1024, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all rows of ``docs(doc_id, text)``, placed gaplessly in sequences of ``size`` tokens.

    A document is its token ids and a closing id 0 (null text: that id alone).
    ``ids`` holds a piece's ids as little-endian 32-bit integers, ``start`` the
    document's ids before it, ``sequence_id`` and ``offset`` its place. Rows
    that repeat a ``doc_id`` are packed like any others. Other columns are
    ignored. ``tokenizers`` is the folder with the vocabulary (default:
    TOKENIZER_DIR). A sequence is filled within one task, so nothing is shuffled.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _pack(size, tokenizer_folder(tokenizers)), PIECES)
