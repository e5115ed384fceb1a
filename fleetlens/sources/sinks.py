"""Snapshot and table writers.

A staged table is delivered twice: as a dated snapshot (history, one folder of
part files per run) and as the current table, replaced in full on every run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

SNAPSHOT_FORMATS = ("parquet", "csv", "json")

# Text layout of zone-less timestamps in CSV and JSON snapshots (microseconds kept).
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# NULL marker in CSV snapshots, so an empty string and NULL stay apart.
CSV_NULL = "\\N"


def snapshot_path(
    product: str, subject: str, method: str, as_of: dt.datetime, fmt: str
) -> str:
    """Relative snapshot location for a run:
    ``product/subject/method/YYYY/MM/DD/method_YYYY_MM_DD_HHMMSS_product_subject.ext``.
    """
    if fmt not in SNAPSHOT_FORMATS:
        raise ValueError(f"unsupported snapshot format {fmt!r}; use one of {SNAPSHOT_FORMATS}")
    stamp = as_of.strftime("%Y_%m_%d_%H%M%S")
    return (
        f"{product}/{subject}/{method}/{as_of:%Y/%m/%d}/"
        f"{method}_{stamp}_{product}_{subject}.{fmt}"
    )


def _csv_ready(df: DataFrame) -> DataFrame:
    """CSV cannot hold nested values: structs, arrays and maps become JSON text."""
    nested = {
        f.name: F.to_json(F.col(f"`{f.name}`"), {"ignoreNullFields": "false"})
        for f in df.schema.fields
        if isinstance(f.dataType, (StructType, ArrayType, MapType))
    }
    return df.withColumns(nested) if nested else df


def write_snapshot(
    df: DataFrame,
    root: str,
    product: str,
    subject: str,
    method: str,
    as_of: dt.datetime,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as the run's snapshot and return the absolute folder.

    Parquet keeps types; CSV gets a header and JSON text for nested values; JSON
    is JSON Lines. Writing the same ``as_of`` again replaces that snapshot.
    Sink errors propagate and fail the job.
    """
    path = f"{root.rstrip('/')}/{snapshot_path(product, subject, method, as_of, fmt)}"
    out = _csv_ready(df) if fmt == "csv" else df
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = (
            writer.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TIMESTAMP_TEXT)
            .option("nullValue", CSV_NULL)
            .option("emptyValue", '""')
        )
    elif fmt == "json":
        writer = writer.option("timestampNTZFormat", TIMESTAMP_TEXT).option(
            "ignoreNullFields", False
        )
    writer.save(path)
    return path


def read_snapshot(spark, path: str, fmt: str, like: DataFrame) -> DataFrame:
    """Read a snapshot back with the schema of the rows that were written."""
    return _read_rows(spark.read, path, fmt, like)


SNAPSHOT_TIME = "snapshot_time"


def read_snapshot_history(
    spark, root: str, product: str, subject: str, method: str, fmt: str = "parquet", like: DataFrame | None = None
) -> DataFrame:
    """The rows of all dated snapshots of one subject, each with its ``snapshot_time``.

    The time comes from the snapshot's name, so Spark reads only the columns that are asked
    for. CSV and JSON snapshots need rows ``like`` theirs for the schema.
    """
    rows = _read_rows(_history_reader(spark, fmt), f"{root}/{product}/{subject}/{method}", fmt, like)
    return rows.withColumn(SNAPSHOT_TIME, _time_in_name(F.col("_metadata.file_path"), method))


def read_snapshot_times(
    spark, root: str, product: str, subject: str, method: str, fmt: str = "parquet"
) -> DataFrame:
    """The ``snapshot_time`` of every dated snapshot, also of those without rows."""
    files = _history_reader(spark, fmt).format("binaryFile").load(f"{root}/{product}/{subject}/{method}")
    return files.select(_time_in_name(F.col("path"), method).alias(SNAPSHOT_TIME)).distinct()


def _history_reader(spark, fmt: str):
    return spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", f"*.{fmt}")


def _time_in_name(path, method: str):
    stamp = F.regexp_extract(path, rf"/{method}_(\d{{4}}_\d\d_\d\d_\d{{6}})_[^/]*/[^/]*$", 1)
    return F.to_timestamp_ntz(stamp, F.lit("yyyy_MM_dd_HHmmss"))


def _read_rows(reader, path: str, fmt: str, like: DataFrame | None) -> DataFrame:
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return (
            reader.schema(like.schema)
            .option("timestampNTZFormat", TIMESTAMP_TEXT)
            .json(path)
        )
    text_schema = StructType(
        [
            StructField(f.name, _csv_type(f.dataType), True)
            for f in like.schema.fields
        ]
    )
    raw = (
        reader.schema(text_schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("nullValue", CSV_NULL)
        .csv(path)
    )
    restored = {
        f.name: F.from_json(F.col(f"`{f.name}`"), f.dataType)
        for f in like.schema.fields
        if isinstance(f.dataType, (StructType, ArrayType, MapType))
    }
    return raw.withColumns(restored) if restored else raw


def bag_fingerprint(df: DataFrame) -> tuple:
    """An order-independent fingerprint of the rows of ``df`` as a bag.

    Row count plus the exact (decimal) sums of two different 64-bit hashes of
    every row: equal bags give equal fingerprints, and different bags collide
    only with negligible probability. It is one map-side-combined aggregation,
    so comparing large tables needs no shuffle of their rows.
    """
    row = df.agg(*fingerprint_columns(df)).first()
    return (row["n"], row["a"], row["b"])


def fingerprint_columns(df: DataFrame) -> list:
    """The aggregate expressions of ``bag_fingerprint`` (usable with ``observe``)."""
    # The hashes skip NULLs, so each column is hashed together with whether it is NULL.
    cols = [part for c in df.columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    first = F.xxhash64(*cols).cast("decimal(38,0)")
    second = F.hash(*cols).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("n"), F.sum(first).alias("a"), F.sum(second).alias("b")]


def _csv_type(data_type):
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return StringType()
    return data_type


def table_location(spark, table: str) -> str:
    """Folder of a current table: ``<output root>/tables/<table>``."""
    from fleetlens.session import output_root

    return f"{output_root(spark)}/tables/{table}"


def replace_table(df: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Replace the current table in full (never appends) and return it.

    The rows are first written to a new folder under ``location``; only then does
    the external table switch to it. A write that fails leaves the old table as it was.
    """
    spark = df.sparkSession
    path = f"{location or table_location(spark, table)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path, source="parquet", schema=df.schema)
    return spark.table(table)


def publish_snapshot_and_table(
    df: DataFrame,
    table: str,
    root: str,
    product: str,
    subject: str,
    method: str,
    as_of: dt.datetime,
    fmt: str = "parquet",
) -> DataFrame:
    """Deliver the same rows to the current table and to the dated snapshot.

    The plan runs once: the table is written first, and the snapshot is written
    from that table, whatever its format.
    """
    current = replace_table(df, table)
    write_snapshot(current, root, product, subject, method, as_of, fmt)
    return current


__all__ = [
    "SNAPSHOT_FORMATS",
    "bag_fingerprint",
    "publish_snapshot_and_table",
    "read_snapshot",
    "read_snapshot_history",
    "read_snapshot_times",
    "replace_table",
    "snapshot_path",
    "write_snapshot",
]
