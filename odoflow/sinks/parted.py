"""Stored tables that are changed part by part.

The rows of a table lie in parts: hash buckets of an id, or days or months. A
change reads and rewrites only the parts that its rows fall into; all others
stay as they are. Which folders make up the table is written in a manifest, one
small file per version. Its appearance is the one step in which readers move on
to the new version: a writer that dies before it leaves the old version whole,
and folders it has written are never read.

The manifest also keeps the batches that went into the table, so a batch that
is sent again after a failure changes nothing. One writer at a time may change
a table; readers need no care.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_part"
MANIFEST = "kind string, name string, value string"
# A part that consists of this many folders is rewritten as one when rows are next added to it.
MOST_FOLDERS = 16


def id_bucket(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets))


def day_of(column: str) -> Column:
    return F.to_date(column)


def month_of(column: str) -> Column:
    return F.trunc(F.to_date(column), "month")


@dataclass
class Version:
    """One version: the folders of each part, the last number of each sender's batches, and free notes."""

    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)

    def holds(self, batch: tuple[str, int] | None) -> bool:
        return batch is not None and self.batches.get(batch[0], -1) >= batch[1]


class PartedTable:
    """The table under ``root``, whose rows are laid out by ``part``, a column over ``schema``.

    A null ``part`` is a part of its own. ``part`` must stay the same for the
    life of a table; a table laid out otherwise is refused.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: Column):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.part = F.coalesce(part.cast("string"), F.lit("none"))
        self.layout = str(part)

    def _manifests(self) -> list[str]:
        """Names of the complete manifests; only the folder is listed, no file is opened."""
        try:
            files = (self.spark.read.schema(MANIFEST).option("recursiveFileLookup", True)
                     .parquet(f"{self.root}/manifest").inputFiles())
        except AnalysisException:
            return []
        return sorted(re.search(r"/manifest/([^/]+)/[^/]+$", file)[1] for file in files)

    def version(self) -> Version:
        """The newest version; number 0, without parts, if nothing has been written yet."""
        names = self._manifests()
        if not names:
            return Version()
        found = Version(int(names[-1].split("-")[0]))
        for kind, name, value in self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifest/{names[-1]}").collect():
            if kind == "folder":
                found.parts.setdefault(name, []).append(value)
            elif kind == "batch":
                found.batches[name] = int(value)
            elif kind == "note":
                found.notes[name] = value
            elif value != self.layout:
                raise ValueError(f"{self.root} is laid out by {value}, not by {self.layout}")
        return found

    def _publish(self, version: Version) -> None:
        rows = [("layout", "", self.layout)]
        rows += [("folder", part, folder) for part, folders in version.parts.items() for folder in folders]
        rows += [("batch", name, str(number)) for name, number in version.batches.items()]
        rows += [("note", name, value) for name, value in version.notes.items()]
        path = f"{self.root}/manifest/{version.number:012d}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("errorifexists").parquet(path)

    def _write(self, rows: DataFrame, allowed: set[str]) -> dict[str, str]:
        """Write ``rows`` to a new folder; the folder of each part that got any."""
        folder = f"data/{uuid.uuid4().hex[:16]}"
        (rows.select(*self.schema.names).withColumn(PART, self.part).hint("rebalance", PART)
         .write.mode("errorifexists").partitionBy(PART).parquet(f"{self.root}/{folder}"))
        files = self.spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(f"{self.root}/{folder}").inputFiles()
        written = {re.search(rf"/{PART}=([^/]+)/[^/]+$", file)[1] for file in files}
        if not written <= allowed:
            raise ValueError(f"the change moved rows to other parts: {sorted(written - allowed)[:5]}")
        return {part: f"{folder}/{PART}={part}" for part in written}

    def read(self, parts=None, version: Version | None = None) -> DataFrame:
        """The table's rows, or those of the given ``parts``; no rows before the first write."""
        version = version or self.version()
        chosen = version.parts if parts is None else [part for part in parts if part in version.parts]
        folders = [f"{self.root}/{folder}" for part in chosen for folder in version.parts[part]]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _change(self, rows: DataFrame, batch, notes, work: Callable[[DataFrame, Version, list[str]], dict[str, list[str]]]) -> list[str]:
        version = self.version()
        if version.holds(batch):
            return []
        rows = rows.select(*self.schema.names).persist()
        try:
            # At most one value per part of the table.
            touched = [part for part, in rows.select(self.part).distinct().collect()]
            changed = work(rows, version, touched) if touched else {}
        finally:
            rows.unpersist()
        parts = {**version.parts, **changed}
        self._publish(Version(version.number + 1, {part: folders for part, folders in parts.items() if folders},
                              version.batches | ({batch[0]: batch[1]} if batch else {}), version.notes | (notes or {})))
        return touched

    def merge(self, rows: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame],
              batch: tuple[str, int] | None = None, notes: dict[str, str] | None = None) -> list[str]:
        """Replace the parts that ``rows`` fall into by ``merged(stored, rows)``, in one new version.

        ``stored`` holds the present rows of these parts. ``batch``, a sender
        and a rising number, makes the change happen once. Returns the parts.
        """
        def work(rows, version, touched):
            written = self._write(merged(self.read(touched, version), rows), set(touched))
            return {part: [written[part]] if part in written else [] for part in touched}

        return self._change(rows, batch, notes, work)

    def add_new(self, rows: DataFrame, key: str, batch: tuple[str, int] | None = None) -> list[str]:
        """Add the rows whose ``key`` isn't stored yet in their part; stored rows stay where they are.

        Only the keys of the parts that ``rows`` fall into are read. ``rows``
        themselves must not repeat a key.
        """
        def work(rows, version, touched):
            stored = self.read(touched, version).select(F.col(key).alias("_stored"))
            new = rows.join(stored, rows[key] == stored["_stored"], "left_anti")
            crowded = [part for part in touched if len(version.parts.get(part, [])) >= MOST_FOLDERS]
            written = self._write(self.read(crowded, version).unionByName(new) if crowded else new, set(touched))
            return {part: ([] if part in crowded else version.parts.get(part, [])) + ([written[part]] if part in written else [])
                    for part in touched}

        return self._change(rows, batch, None, work)


def replace_rows(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which new rows take the place of stored ones with the same ``keys`` (never null)."""
    return lambda stored, rows: stored.join(rows.select(*keys), list(keys), "left_anti").select(*rows.columns).unionByName(rows)
