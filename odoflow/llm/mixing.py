"""Mixes sources to target weights by choosing how often each document is repeated.

Each source gets a share of the word budget by weight, up to a limit of
repeats. That gives every document of a source the same fractional number of
copies. Dependent rounding turns these into whole numbers: pairs of documents
trade probability at random until one of the two is settled, so each document
keeps its expected number of copies and the source keeps its sum. Documents of
similar size trade with each other. The one document left over in each group is
paired again in the next round, a reduction tree over all groups of a source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from odoflow.llm.hashing import mix
from odoflow.llm.staging import staged, unused_name

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
GROUP_ROWS = 10_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = 1.5, most_copies: float = 2.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for a table of ``source`` and ``size``.

    The targets share ``budget`` times all sizes in proportion to ``weights``,
    dealt to the sources in code-point order (null last) and repeated. None is
    above ``most_copies`` times its source's size; what a source cannot take
    goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    room = F.col("source_size") * F.lit(most_copies)
    # Sources reach their limit in the order of room per weight; the share of one weight unit is set by those that don't.
    full = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (totals.withColumn("weight", weight).withColumn("room", room)
              .withColumn("room_before", F.sum("room").over(full) - F.col("room"))
              .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(full) + F.col("weight"))
              .withColumn("unit", (F.sum("source_size").over(everything) * F.lit(budget) - F.col("room_before"))
                          / F.col("weight_left")))
    unit = F.min(F.when(F.col("unit") * F.col("weight") <= F.col("room"), F.struct("room_before", "unit"))).over(everything)["unit"]
    return ranked.select("source", "source_size", F.least("room", F.coalesce(unit * F.col("weight"), "room")).alias("target"))


def _draw(doc_ids: np.ndarray, round_number: int) -> np.ndarray:
    return (mix(mix(doc_ids.view(np.uint64)) + np.uint64(round_number)) >> np.uint64(11)) / float(1 << 53)


def round_pairs(shares: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int]:
    """Pivotal rounding of fractional ``shares``: all but one end at 0 or 1; the position of that one, or -1."""
    shares = shares.copy()
    left = -1
    for i, share in enumerate(shares):
        if share <= 0 or share >= 1:
            continue
        if left < 0:
            left = i
            continue
        a, b = shares[left], share
        if a + b < 1:
            # One gives all it has to the other.
            gone, stays = (i, left) if draws[i] * (a + b) < a else (left, i)
            shares[gone], shares[stays] = 0.0, a + b
        else:
            # One takes what it lacks from the other.
            whole, stays = (left, i) if draws[i] * (2 - a - b) < 1 - b else (i, left)
            shares[whole], shares[stays] = 1.0, a + b - 1
        left = stays if 1e-9 < shares[stays] < 1 - 1e-9 else -1
        if left < 0:
            shares[stays] = round(shares[stays])
    return shares, left


def _round(round_number: int, last: bool):
    def rounding(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "ascending"), ("doc_id", "ascending"), ("text_key", "ascending")])
        keys = table["text_key"].to_numpy() ^ table["doc_id"].fill_null(-1).to_numpy()
        draws = _draw(keys, round_number)
        shares, left = round_pairs(table["share"].to_numpy(), draws)
        if last and left >= 0:
            shares[left] = float(draws[left] < shares[left])
        return table.set_column(table.schema.get_field_index("share"), "share", pa.array(shares))
    return rounding


def plan_mix(docs: DataFrame, weights=WEIGHTS, budget: float = 1.5, most_copies: float = 2.0) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, text, source)``.

    Returns ``doc_id``, ``text_key`` (a hash of the text, to tell rows that
    share an id), ``size`` in words, ``source_size``, ``target`` and ``copies``.
    Null texts have size 0; null sources form one source; see ``source_targets``
    for the weights. The same rows always give the same mix.
    """
    sizes = staged(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, budget, most_copies)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.groupBy("source").agg(F.count("*").alias("rows"))
    per_source = targets.join(rows, targets["source"].eqNullSafe(rows["source"])).select(
        targets["source"].alias("of"), "source_size", "target", copies.alias("copies"),
        F.ceil(F.col("rows") / GROUP_ROWS).alias("groups"))
    plan = (sizes.join(per_source, sizes["source"].eqNullSafe(per_source["of"])).drop("of")
            .withColumns({"whole": F.floor("copies"), "share": F.col("copies") - F.floor("copies"),
                          "part": F.pmod(F.xxhash64("doc_id", "text_key"), F.col("groups"))}).drop("copies"))
    largest = per_source.agg(F.max("groups")).first()[0] or 1
    settled, round_number = [], 0
    while True:
        last = largest <= 1
        plan = plan.groupBy("source", "part").applyInArrow(_round(round_number, last), plan.schema)
        if last:
            break
        plan = staged(plan, "mix-round")
        is_settled = F.col("share").isin(0.0, 1.0)
        settled.append(plan.where(is_settled))
        plan = plan.where(~is_settled).withColumns({
            "groups": F.ceil(F.col("groups") / GROUP_ROWS), "part": F.floor(F.col("part") / GROUP_ROWS)})
        largest, round_number = -(-largest // GROUP_ROWS), round_number + 1
    for part in settled:
        plan = plan.unionByName(part)
    return plan.select("doc_id", "text_key", "size", "source_size", "target",
                       (F.col("whole") + F.col("share")).cast("long").alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``plan_mix`` takes it.

    Rows equal in ``doc_id`` and text each get their mean number of copies.
    """
    plan = plan_mix(docs, **options).groupBy("doc_id", "text_key").agg(F.round(F.avg("copies")).cast("int").alias("copies"))
    name = unused_name(docs, "plan")
    plan = plan.where("copies > 0").select(F.struct("*").alias(name))
    key = docs["doc_id"].eqNullSafe(F.col(f"{name}.doc_id")) & (F.xxhash64(docs["text"]) == F.col(f"{name}.text_key"))
    return docs.join(plan, key).withColumn(name, F.explode(F.array_repeat(F.lit(0), F.col(f"{name}.copies")))).drop(name)
