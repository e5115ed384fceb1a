"""Readers for landed vendor data, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fleetlens import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<base_dir>/<name>.parquet`` with its declared schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_pages(
    spark: SparkSession,
    path: str,
    entity: str,
    record_schema: StructType | str,
    folder_fields: list[StructField] | None = None,
) -> DataFrame:
    """Turn landed JSON page envelopes into one row per entity.

    Each page file holds one JSON object ``{"pageDetails": {...}, "<entity>": [...]}``.
    The page number is taken from a ``page_no`` field of the envelope when the
    landing wrote one, else from a ``page_no=<n>`` folder of the landing layout.
    Output: ``page_no``, ``page_pos`` (0-based index in the array) and the record
    fields. A page without the array, or with an empty one, gives no rows;
    repeated records are kept; unknown fields are ignored. ``folder_fields``
    names further ``key=value`` folder levels of the layout (such as the alert
    feed) to return as columns before ``page_no``.
    """
    envelope, folders = page_envelope(entity, record_schema, folder_fields)
    pages = spark.read.schema(envelope).option("multiLine", True).json(path)
    return explode_pages(pages, entity, record_schema, folders)


def page_envelope(
    entity: str, record_schema: StructType | str, folder_fields: list[StructField] | None = None
) -> tuple[StructType, list[StructField]]:
    """The declared schema of one page file (plus its folder fields)."""
    if isinstance(record_schema, str):
        record_schema = schemas.as_struct(record_schema)
    folders = list(folder_fields or [])
    envelope = StructType(
        folders
        + [
            StructField("page_no", LongType()),
            StructField("pageDetails", StructType.fromDDL("nextPageUrl STRING")),
            StructField(entity, ArrayType(record_schema)),
        ]
    )
    return envelope, folders


def explode_pages(
    pages: DataFrame,
    entity: str,
    record_schema: StructType | str,
    folders: list[StructField] | None = None,
) -> DataFrame:
    """One row per array element of page envelopes (batch or streaming frame)."""
    if isinstance(record_schema, str):
        record_schema = schemas.as_struct(record_schema)
    names = [f.name for f in folders or []]
    exploded = pages.select(
        *names,
        F.col("page_no"),
        F.posexplode(F.col(f"`{entity}`")).alias("page_pos", "rec"),
    )
    return exploded.select(
        *names,
        "page_no",
        F.col("page_pos").cast("int").alias("page_pos"),
        *[F.col("rec")[f.name].alias(f.name) for f in record_schema.fields],
    )


def read_json_records(
    spark: SparkSession, path: str, record_schema: StructType | str
) -> DataFrame:
    """Read unpaged JSON documents: a top-level array of records or one object.

    Arrays keep their order as ``doc_pos`` (0-based) so feed order survives;
    ``key=value`` folders of the layout come back as columns.
    Each document is read whole by one task, which suits the small reference
    feeds this is for (support dates, the account record); paged entity data
    goes through ``read_pages`` instead, one page file per record batch.
    """
    if isinstance(record_schema, str):
        record_schema = schemas.as_struct(record_schema)
    text = spark.read.text(path, wholetext=True)
    body = F.trim(F.col("value"))
    as_array = F.from_json(body, ArrayType(record_schema))
    as_object = F.from_json(body, record_schema)
    records = F.when(body.startswith("["), as_array).otherwise(F.array(as_object))
    folders = [c for c in text.columns if c != "value"]
    exploded = text.select(*folders, F.posexplode(records).alias("doc_pos", "rec"))
    return exploded.select(
        *folders, "doc_pos", *[F.col("rec")[f.name].alias(f.name) for f in record_schema.fields]
    )


def read_product_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed JSON array of product names as ``position, product`` rows (1-based)."""
    text = spark.read.text(path, wholetext=True)
    products = F.from_json(F.col("value"), ArrayType(StringType()))
    return text.select(F.posexplode(products).alias("pos", "product")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "product"
    )


def read_asset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a hardware-asset CSV export: header row, UTF-8, quoted multi-line cells.

    Every column is read as text under the header's own names; a blank cell
    becomes NULL. Quotes inside cells are doubled in the file (RFC 4180).
    Cells may span lines, so a file cannot be split between tasks: large
    exports should land as several files, which are read in parallel.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


# Landed tables that arrive as paged JSON envelopes, and the array key of each.
PAGED_ENTITIES = {
    "rmm_sites": "sites",
    "rmm_variables": "variables",
    "rmm_devices": "devices",
    "rmm_alerts": "alerts",
    "rmm_activity_logs": "activities",
}

# Columns the layout supplies (folders, positions) rather than the records.
_LAYOUT_COLUMNS = {"feed", "feed_pos", "page_no", "page_pos", "position"}


def read_landed_json(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table delivered as JSON, with the same columns as its Parquet form.

    Layout under ``<base_dir>/<name>/``:

    * paged entities (sites, variables, devices, activity logs): ``page_no=<n>/``
      folders of envelopes; alerts add a ``feed=<open|resolved>/`` level;
    * the account: one JSON object;
    * support feeds: ``feed=<name>/`` folders holding one JSON array each
      (``feed_pos`` is the 1-based array position), or one array for the
      release feed;
    * the product list: one JSON array of names;
    * the asset export: CSV files with a header.
    """
    path = f"{base_dir.rstrip('/')}/{name}"
    schema = schemas.as_struct(schemas.RAW_TABLES[name])
    columns = schema.fieldNames()
    record = StructType([f for f in schema.fields if f.name not in _LAYOUT_COLUMNS])
    if name in PAGED_ENTITIES:
        folders = [StructField("feed", StringType())] if "feed" in columns else []
        rows = read_pages(spark, path, PAGED_ENTITIES[name], record, folders)
        return rows.select(*columns)
    if name == "eol_products":
        return read_product_list(spark, path)
    if name == "asset_export":
        return read_asset_csv(spark, path).select(*columns)
    docs = read_json_records(spark, path, record)
    if "feed_pos" in columns:
        docs = docs.withColumn("feed_pos", (F.col("doc_pos") + 1).cast("int"))
    return docs.select(*columns)
