"""Checks before money is paid out: trips logged for the same time, and unusual or repeated expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.numbering import numbered
from odoflow.plans.trips import distinct_trips

# Trips are compared within slices of time, so a user with very many trips is dealt over many tasks.
SLICE_MICROS = 6 * 3_600_000_000


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Trips that share time with other trips of their user: how many others, and for how many minutes.

    Each trip is cut at the edges of fixed slices of time. Within a user's slice
    the starts and ends of the pieces are passed once in time order: pieces
    that overlap a given one are those begun before its end, less those ended by
    its start. No pairs of trips are formed. Two pieces that both come from the
    slice before have met there and are not counted again.
    """
    t = distinct_trips(trips, "user_id", "start_time", "end_time", "reimbursement").where("end_time > start_time and user_id is not null")
    start, end = F.unix_micros("start_time"), F.unix_micros("end_time")
    slices = F.sequence(F.floor(start / SLICE_MICROS), F.floor((end - 1) / SLICE_MICROS))
    pieces = t.withColumn("slice", F.explode(slices)).withColumns({
        "from": F.greatest(start, F.col("slice") * SLICE_MICROS), "to": F.least(end, (F.col("slice") + 1) * SLICE_MICROS),
        "continued": (start < F.col("slice") * SLICE_MICROS).cast("long")})
    edges = pieces.select("*", F.inline(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("begins")),
                                                F.struct(F.col("to").alias("at"), F.lit(0).alias("begins"))))).drop("from", "to")

    # Ends come before starts of the same instant: trips that only touch don't overlap.
    in_order = Window.partitionBy("user_id", "slice").orderBy("at", "begins", "id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    begun, begins = F.sum("begins").over(so_far), F.col("begins") == 1
    passed = edges.withColumns({
        "begun": begun, "ended": F.row_number().over(in_order) - begun, "continuing": F.sum(F.col("continued") * F.col("begins")).over(so_far),
        "next": F.lead("at").over(in_order)})
    shared = F.when(F.col("begun") - F.col("ended") > 1, F.col("next") - F.col("at")).otherwise(0)
    passed = passed.withColumn("shared", shared).withColumn("shared_before", F.coalesce(F.sum("shared").over(before), F.lit(0)))
    met_before = F.when(F.col("continued") == 1, F.col("continuing") - 1).otherwise(0)
    return passed.groupBy("id", "user_id", "start_time", "end_time", "reimbursement").agg(
        F.sum(F.when(begins, -F.col("ended") - 1).otherwise(F.col("begun") - met_before)).alias("overlapping_trips"),
        (F.sum(F.when(begins, -F.col("shared_before")).otherwise(F.col("shared_before"))) / 60_000_000).alias("overlap_minutes"),
    ).where("overlapping_trips > 0")


def typical_amounts(ledger: DataFrame) -> DataFrame:
    """The median positive amount of each expense type, from amounts sorted across tasks."""
    ranked = numbered(ledger.where("amount > 0").select("expense_type", "amount"), "expense_type", "amount", within="expense_type")
    # One row per expense type.
    sizes = ranked.groupBy("expense_type").agg(F.max("row_number").alias("n"))
    return (ranked.join(F.broadcast(sizes), "expense_type").where("row_number in ((n + 1) div 2, (n + 2) div 2)")
            .groupBy("expense_type").agg(F.avg("amount").alias("typical_amount")))


def expense_audit(ledger: DataFrame, factor: float = 10) -> DataFrame:
    """Expenses above ``factor`` times what is typical of their type, and those entered again for the same user, day and amount."""
    cents = C.round_half_even("amount", 2)
    rows = ledger.select("expense_type", "id", "user_id", "created_at", "amount", F.when(~C.is_blank("user_id") & (cents > 0), cents).alias("cents"),
                         C.utc_date(F.coalesce("expense_date", "created_at")).alias("day"))
    same = ["user_id", "day", "cents"]
    entered_again = rows.where("cents is not null").groupBy(*same).agg((F.count(F.lit(1)) - 1).alias("repeats")).where("repeats > 0")
    # One row per expense type.
    judged = rows.join(F.broadcast(typical_amounts(ledger)), "expense_type", "left").join(entered_again, same, "left")
    return judged.select(
        "expense_type", "id", "user_id", "created_at", "amount", "typical_amount",
        F.coalesce(F.col("amount") > factor * F.col("typical_amount"), F.lit(False)).alias("is_high"),
        F.coalesce("repeats", F.lit(0)).alias("repeats"),
    ).where("is_high or repeats > 0")
