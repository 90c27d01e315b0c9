"""Renders dialogues for training, once for every speaker in the assistant's place."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

NOT_SPEAKERS = ("system",)
UNKNOWN = "unknown"
# Renderings are handed on once they have so many characters together.
CHARS_OUT = 4_000_000
MARKS = re.compile(r"<\|(im_start|im_end)\|>")
OUTPUT = pa.schema([("conv_id", pa.int64()), ("assistant", pa.string()), ("text", pa.string()),
                    ("learn", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def render(turns: list[dict], assistant: str) -> tuple[str, list[dict]]:
    """The dialogue as ``assistant`` would continue it, and the character spans to learn from.

    Every other speaker is a named user. The spans hold the assistant's words
    and the sign that ends its turn. Signs within a text are written with
    spaces, so that no text can pass for a turn.
    """
    parts, spans, length = [], [], 0
    for turn in turns:
        speaker, text = turn["speaker"], MARKS.sub(r"<| \1 |>", turn["text"] or "")
        own = speaker == assistant
        head = "assistant" if own else speaker if speaker in NOT_SPEAKERS else f"user name={MARKS.sub(' ', speaker or UNKNOWN)}"
        opening, body = f"<|im_start|>{head}\n", f"{text}<|im_end|>"
        if own:
            spans.append({"start": length + len(opening), "end": length + len(opening) + len(body)})
        parts.append(f"{opening}{body}\n")
        length += len(opening) + len(body) + 1
    return "".join(parts), spans


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(OUTPUT)
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, OUTPUT)], schema=OUTPUT)


def _render(batches):
    for batch in batches:
        rows, chars = [], 0
        for i in range(len(batch)):
            dialogue = batch.slice(i, 1).to_pylist()[0]
            for speaker in dialogue["speakers"]:
                rows.append((dialogue["conv_id"], speaker, *render(dialogue["turns"], speaker)))
                chars += len(rows[-1][2])
                if chars > CHARS_OUT:
                    yield _batch(rows)
                    rows, chars = [], 0
        yield _batch(rows)


def rotate_perspectives(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``assistant``, ``text`` and ``learn`` from ``conversations(conv_id, turn, role, text)``.

    Each role of a conversation but ``system`` gets a rendering with itself as
    the assistant and the others as named users; ``learn`` lists the spans
    (start, end in characters) that it says. Turns follow ``turn``, ties by role
    and text; repeated rows are kept, null texts are empty, and turns without a
    number come first. A turn without a role is shown as said by ``unknown``,
    who gets no rendering. Rows without a ``conv_id`` belong to no dialogue and
    are left out. Every rendering holds the whole dialogue, however long.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.nullif(F.trim("role"), F.lit("")).alias("speaker"), F.col("text").cast("string").alias("text"))
    speakers = (turns.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*NOT_SPEAKERS))
                .groupBy("conv_id").agg(F.sort_array(F.collect_set("speaker")).alias("speakers")))
    dialogues = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    return dialogues.join(speakers, "conv_id").select("conv_id", "turns", "speakers").mapInArrow(
        _render, "conv_id long, assistant string, text string, learn array<struct<start: int, end: int>>")
