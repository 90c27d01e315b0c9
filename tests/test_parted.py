"""Tables changed part by part: only touched parts are rewritten, versions switch at once, batches count once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odoflow.sinks import parted

SCHEMA = T.StructType().add("id", "string").add("day", "date").add("n", "long")


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), "id string, day string, n long").withColumn("day", F.to_date("day"))


def ids(table):
    return sorted((r.id, r.n) for r in table.read().collect())


@pytest.fixture()
def by_day(spark, scratch_dir):
    table = parted.PartedTable(spark, f"{scratch_dir}/by day", SCHEMA, parted.day_of("day"))
    table.merge(frame(spark, ("a", "2025-01-01", 1), ("b", "2025-01-02", 2), ("c", None, 3)), parted.replace_rows("id"))
    return table


def test_a_change_rewrites_only_the_parts_it_touches(spark, by_day):
    before = by_day.version()
    touched = by_day.merge(frame(spark, ("b", "2025-01-02", 20), ("d", "2025-01-03", 4)), parted.replace_rows("id"))
    after = by_day.version()
    assert sorted(touched) == ["2025-01-02", "2025-01-03"] and after.number == before.number + 1
    assert all(after.parts[part] == before.parts[part] for part in ("2025-01-01", "none"))
    assert ids(by_day) == [("a", 1), ("b", 20), ("c", 3), ("d", 4)]
    assert sorted(r.id for r in by_day.read(version=before).collect()) == ["a", "b", "c"]


def test_a_writer_that_fails_leaves_the_old_version(spark, by_day):
    broken = lambda stored, rows: rows.withColumn("n", F.raise_error(F.lit("made-up failure")).cast("long"))
    with pytest.raises(Exception, match="made-up failure"):
        by_day.merge(frame(spark, ("a", "2025-01-01", 9)), broken)
    assert ids(by_day) == [("a", 1), ("b", 2), ("c", 3)]


def test_a_batch_counts_once_and_an_emptied_part_goes(spark, by_day):
    add = lambda stored, rows: stored.unionByName(rows)
    for _ in range(2):
        by_day.merge(frame(spark, ("e", "2025-01-01", 5)), add, ("sender", 0))
    by_day.merge(frame(spark, ("e", "2025-01-01", 6)), add, ("other", 0))
    assert ids(by_day) == [("a", 1), ("b", 2), ("c", 3), ("e", 5), ("e", 6)]
    by_day.merge(frame(spark, ("x", "2025-01-01", 0)), lambda stored, rows: stored.limit(0))
    assert ids(by_day) == [("b", 2), ("c", 3)] and "2025-01-01" not in by_day.version().parts


def test_only_new_keys_are_added_and_crowded_parts_are_joined(spark, by_day, monkeypatch):
    monkeypatch.setattr(parted, "MOST_FOLDERS", 2)
    for n, row in enumerate([("a", "2025-01-01", 7), ("f", "2025-01-01", 7), ("g", "2025-01-01", 8), ("c", None, 9)]):
        by_day.add_new(frame(spark, row), "id", ("stream", n))
    assert ids(by_day) == [("a", 1), ("b", 2), ("c", 3), ("f", 7), ("g", 8)]
    assert len(by_day.version().parts["2025-01-01"]) == 1


def test_another_layout_and_moved_rows_are_refused(spark, by_day):
    with pytest.raises(ValueError, match="laid out"):
        parted.PartedTable(spark, by_day.root, SCHEMA, parted.month_of("day")).version()
    with pytest.raises(ValueError, match="other parts"):
        by_day.merge(frame(spark, ("a", "2025-01-01", 1)), lambda stored, rows: rows.withColumn("day", F.to_date(F.lit("2030-01-01"))))


def test_a_table_without_versions_is_empty(spark, scratch_dir):
    assert parted.PartedTable(spark, f"{scratch_dir}/none", SCHEMA, parted.id_bucket("id", 4)).read().count() == 0
