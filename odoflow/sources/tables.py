"""Reading the app's exported tables.

An export folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). ``TableSource`` reads them with the declared
schemas; absent optional tables are reported as missing rather than failing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from odoflow.functions.columns import coerce_numeric
from odoflow.session import prepare_session
from odoflow.sources import schemas


class TableSource:
    """The exported tables under one folder.

    ``fmt`` is any file format Spark reads (parquet, json, csv, orc). Column
    pruning and filters on the returned frames reach the file scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet",
                 overrides: dict[str, str | DataFrame] | None = None):
        self.spark = prepare_session(spark)
        self.base_dir = base_dir.rstrip("/")
        self.fmt = fmt
        self.overrides = dict(overrides or {})

    def path(self, name: str) -> str:
        return self.overrides.get(name) or f"{self.base_dir}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        """Read a table; declared tables get their schema, others keep the stored one.

        NaN counts as a missing number and becomes null here, so totals and
        fallbacks further on need not think of it.
        A table given in ``overrides`` is a table this package wrote (for
        example the normalized trips): a path, read with its stored schema, or a
        DataFrame.
        """
        if name in self.overrides:
            given = self.overrides[name]
            return given if isinstance(given, DataFrame) else self.spark.read.parquet(given)
        reader = self.spark.read.format(self.fmt)
        declared = schemas.DECLARED.get(name)
        if declared is not None:
            reader = reader.schema(declared)
        elif self.fmt == "csv":
            reader = reader.option("header", True).option("inferSchema", True)
        table = reader.load(self.path(name))
        return table.select(*[coerce_numeric(f"`{c}`").alias(c) if kind == "double" else f"`{c}`" for c, kind in table.dtypes])

    def read_optional(self, name: str) -> DataFrame | None:
        """Read a table, or return None when it does not exist."""
        try:
            df = self.read(name)
            _ = df.schema  # resolving the schema checks that the path exists
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return df

    def exists(self, name: str) -> bool:
        return self.read_optional(name) is not None

    @cached_property
    def profiles(self) -> DataFrame:
        return self.read("profiles")

    @cached_property
    def auth_users(self) -> DataFrame:
        return self.read("auth_users")

    @cached_property
    def trips(self) -> DataFrame:
        return self.read("trips")

    @property
    def user_history(self) -> DataFrame:
        """What all-time figures of users are counted from: stored ``user_months`` if given, else the trips."""
        return self.read("user_months") if "user_months" in self.overrides else self.trips

    @cached_property
    def gas_expenses(self) -> DataFrame:
        return self.read("gas_expenses")

    @cached_property
    def maintenance_expenses(self) -> DataFrame:
        return self.read("maintenance_expenses")

    @cached_property
    def custom_expenses(self) -> DataFrame:
        return self.read("custom_expenses")

    @cached_property
    def trip_expenses(self) -> DataFrame:
        return self.read("trip_expenses")

    @cached_property
    def global_destinations(self) -> DataFrame:
        return self.read("global_destinations")

    @cached_property
    def upgrade_intent_log(self) -> DataFrame:
        return self.read("upgrade_intent_log")

    @cached_property
    def query_log(self) -> DataFrame:
        return self.read("query_log")


def open_source(spark: SparkSession, source) -> TableSource:
    """A ``TableSource`` for an export folder, or the given source itself."""
    return source if isinstance(source, TableSource) else TableSource(spark, source)


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, columns: list[str] | None = None,
               filters: list | None = None, order: list | None = None, limit: int | None = None) -> DataFrame:
    """Read a table with an optional declared schema, then select, filter, order and limit.

    Filters are Column predicates (for example ``F.col("created_at") >= ts`` or
    ``F.col("id").isin(ids)``); comparisons of stored columns with literals
    reach the file scan. ``limit`` needs ``order`` for a deterministic result.
    """
    reader = prepare_session(spark).read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    df = reader.load(path)
    for predicate in filters or []:
        df = df.where(predicate)
    if columns:
        df = df.select(*columns)
    if order:
        df = df.orderBy(*order)
    if limit is not None:
        if not order:
            raise ValueError("a limit needs an order")
        df = df.limit(limit)
    return df
