"""Report files: CSV exports, bundles, a JSON document and metric tables.

Writers keep Spark's parallel part files (no funnelling through one task) and
count their rows while they write, so manifests need no second look at the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odoflow.functions import columns as C

MANIFEST_SCHEMA = "name string, path string, rows bigint"

# Display formats of report_format: how a column is turned into text.
FORMATS = ("datetime", "money", "percent", "miles", "minutes", "yesno", "text")


def report_format(df: DataFrame, spec: dict[str, str], headers: dict[str, str] | None = None) -> DataFrame:
    """Export-ready text columns: ``spec`` maps a column to one of ``FORMATS``.

    datetime -> 'yyyy-MM-dd HH:mm UTC'; money -> '$1,234.50'; percent -> '12.3%';
    miles -> '12.3 mi'; minutes -> '12.3 min'; yesno -> 'Yes'/'No'; text as is.
    Null or empty values become '-'. ``headers`` renames the output columns.
    Numbers are rounded half to even before formatting.
    """
    unknown = set(spec.values()) - set(FORMATS)
    if unknown:
        raise ValueError(f"unknown formats: {sorted(unknown)}")

    def fmt(c: str, kind: str):
        v = F.col(c)
        if kind == "datetime":
            text = F.concat(F.date_format(v, "yyyy-MM-dd HH:mm"), F.lit(" UTC"))
        elif kind == "money":
            text = F.concat(F.lit("$"), F.format_number(C.round_half_even(v, 2), 2))
        elif kind == "percent":
            text = F.concat(F.format_string("%.1f", C.round_half_even(v, 1)), F.lit("%"))
        elif kind == "miles":
            text = F.concat(F.format_string("%.1f", C.round_half_even(v, 1)), F.lit(" mi"))
        elif kind == "minutes":
            text = F.concat(F.format_string("%.1f", C.round_half_even(v, 1)), F.lit(" min"))
        elif kind == "yesno":
            text = F.when(v, F.lit("Yes")).when(~v, F.lit("No"))
        else:
            text = v.cast("string")
        return C.dash_if_missing(F.when(v.isNotNull(), text))

    headers = headers or {}
    return df.select(*[
        (fmt(c, spec[c]) if c in spec else F.col(c)).alias(headers.get(c, c)) for c in df.columns
    ])


def counted_write(df: DataFrame, write) -> int:
    """Run ``write(df)`` and return the number of rows that it wrote, observed on the way."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get["rows"]


def csv_export(df: DataFrame, path: str) -> int:
    """UTF-8 CSV with a header, quotes escaped by doubling, text kept as is (no trimming); returns the number of rows.

    Timestamps are written as UTC ISO text. Nested columns, which CSV cannot
    hold, are written as JSON text.
    """
    flat = df.select(*[
        F.to_json(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)) else F.col(f.name)
        for f in df.schema.fields
    ])
    return counted_write(flat, lambda rows: (
        rows.write.mode("overwrite")
        .option("header", True).option("encoding", "UTF-8").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)))


def write_parquet(df: DataFrame, path: str) -> int:
    return counted_write(df, lambda rows: rows.write.mode("overwrite").parquet(path))


def manifest(spark: SparkSession, root: str, written: dict[str, int]) -> DataFrame:
    """``name, path, rows`` of the files written under ``root``."""
    return spark.createDataFrame([(name, f"{root}/{name}", rows) for name, rows in written.items()], MANIFEST_SCHEMA)


def write_bundle(spark: SparkSession, frames: dict[str, DataFrame], root: str, as_of=None) -> DataFrame:
    """Write each frame as CSV under ``root`` plus a one-row JSON manifest with the generation time."""
    counts = manifest(spark, root, {name: csv_export(df, f"{root}/{name}") for name, df in frames.items()})
    summary = counts.agg(
        F.current_timestamp().alias("generated_at"),
        C.ts_lit(as_of).alias("as_of"),
        F.collect_list(F.struct("name", "path", "rows")).alias("files"),
    )
    summary.write.mode("overwrite").json(f"{root}/manifest")
    return counts


def write_json_document(spark: SparkSession, sections: dict[str, DataFrame], path: str) -> DataFrame:
    """Write one JSON document: ``generated_at`` plus each section as a list of row objects.

    Each section is a profile result whose size follows the schema (tables and
    columns), not the data, so its rows fit in one document.
    """
    first, *rest = list(sections.items())
    doc = first[1].agg(F.collect_list(F.struct("*")).alias(first[0]))
    doc = doc.select(
        F.current_timestamp().alias("generated_at"), first[0],
        *[df.agg(F.collect_list(F.struct("*"))).scalar().alias(name) for name, df in rest],
    )
    doc.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.json(path)
