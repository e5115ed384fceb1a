"""Structured Streaming versions of the patch-log and alert staging.

Both read landed Parquet as an append-only file stream, keep their progress in
a checkpoint folder (so a stopped query resumes where it left off, without loss
or duplicates), and write to a Parquet file sink, whose commit log makes the
output readable, and exactly-once, while the stream runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql.types import StringType, StructField, StructType

from fleetlens import schemas
from fleetlens.functions.expressions import ts_to_epoch_millis
from fleetlens.operators import activity as activity_ops
from fleetlens.operators import alerts as alert_ops
from fleetlens.sources.landed import PAGED_ENTITIES, explode_pages, page_envelope

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _file_stream(
    spark: SparkSession,
    source: str,
    table: str,
    max_files_per_trigger: int | None,
    file_glob: str | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Raw rows of one landed table read as a file stream.

    ``parquet`` reads files of raw rows; ``json`` reads page envelopes (the
    JSON landing layout) and explodes them into the same raw columns.
    """
    schema = schemas.RAW_TABLES[table]
    if source_format == "json":
        record = schemas.as_struct(schema)
        columns = record.fieldNames()
        fields = [f for f in record.fields if f.name not in ("feed", "page_no", "page_pos")]
        folders = [StructField("feed", StringType())] if "feed" in columns else []
        envelope, folders = page_envelope(PAGED_ENTITIES[table], StructType(fields), folders)
        reader = spark.readStream.schema(envelope).option("multiLine", True)
    else:
        reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source_format == "json":
        pages = reader.json(source)
        return explode_pages(pages, PAGED_ENTITIES[table], StructType(fields), folders).select(*columns)
    return reader.parquet(source)


def _start(
    df: DataFrame, output: str, checkpoint: str, available_now: bool, name: str | None
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def patch_log_rows(logs: DataFrame) -> DataFrame:
    """Patch rows of a (streaming or batch) raw log frame, once per activity id, staged.

    Copies share an id and are identical, so the first copy seen is kept. In a
    stream the seen ids live in the state store, sharded by id over the
    shuffle partitions; no watermark is used because copies can land at any
    delay, and dropping them by age would lose rows.
    """
    patch = logs.where(F.col("category") == F.lit("patch")).dropDuplicates(["id"])
    return activity_ops.stage_log_details(activity_ops.normalize_activity_logs(patch))


def start_patch_log_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    use_rocksdb: bool = True,
    name: str | None = None,
    file_glob: str | None = None,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Stage patch activity continuously from landed activity-log files.

    ``source`` is a folder of raw activity-log Parquet files (``file_glob``
    picks the files by name when the folder holds other tables), or of JSON
    page envelopes with ``source_format="json"``. With
    ``use_rocksdb`` the id state is kept in RocksDB, off the JVM heap, which a
    state of every id ever seen needs at scale (set before the first start; a
    checkpoint keeps the provider it was created with).
    """
    logs = _file_stream(
        spark, source, "rmm_activity_logs", max_files_per_trigger, file_glob, source_format
    )
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    if use_rocksdb:
        spark.conf.set(setting, ROCKSDB_PROVIDER)
    try:
        return _start(patch_log_rows(logs), output, checkpoint, available_now, name)
    finally:  # a started stream has its own copy of the settings
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def alert_patch_pairs(
    alerts: DataFrame,
    logs: DataFrame,
    window: dt.timedelta = dt.timedelta(hours=24),
    lateness: dt.timedelta = dt.timedelta(hours=2),
) -> DataFrame:
    """Alerts paired with the patch attempts of the ``window`` before them on the same device.

    Takes raw rows, streaming or not. Rows may land up to ``lateness`` out of order; the
    watermarks of both streams tell when a row can find no partner any more, and it is then
    dropped from the state. The stream that is behind holds both watermarks back, so it does
    not matter which runs ahead. Copies of an attempt count once.
    """
    late = f"{int(lateness.total_seconds())} seconds"
    alert = alert_ops.normalize_alerts(alerts).select(*alert_ops.ALERT_KEY, "device_uid", "timestamp")
    staged = activity_ops.flatten_patch_details(
        activity_ops.normalize_activity_logs(logs.where(F.col("category") == F.lit("patch")))
    )
    # Watermarks need instants; epoch milliseconds keep them free of the session's time zone.
    timed_alerts = alert.where("device_uid IS NOT NULL AND timestamp IS NOT NULL").withColumn(
        "_alerted", F.timestamp_millis(ts_to_epoch_millis("timestamp"))
    )
    attempts = staged.where("device_uid IS NOT NULL AND date IS NOT NULL AND patch_activity_success IS NOT NULL").select(
        F.col("id").alias("patch_id"),
        F.col("date").alias("patch_date"),
        "patch_activity_success",
        F.col("device_uid").alias("_device"),
        F.timestamp_millis(ts_to_epoch_millis("date")).alias("_patched"),
    )
    once = attempts.withWatermark("_patched", late)
    once = once.dropDuplicatesWithinWatermark(["patch_id"]) if logs.isStreaming else once.dropDuplicates(["patch_id"])
    # Time is cut into slices as long as the window. An alert looks into its own slice and the
    # one before, so a device of very many rows meets in many small groups instead of one.
    length = max(1, int(window / dt.timedelta(milliseconds=1)))

    def slice_of(time: F.Column) -> F.Column:
        return F.floor(F.unix_millis(time) / length)

    slices = F.sequence(slice_of(F.col("_alerted") - F.lit(window)), slice_of(F.col("_alerted")))
    looking = timed_alerts.withWatermark("_alerted", late).withColumn("_slice", F.explode(slices))
    paired = looking.join(
        once.withColumn("_patch_slice", slice_of(F.col("_patched"))),
        (F.col("device_uid") == F.col("_device"))
        & (F.col("_slice") == F.col("_patch_slice"))
        & (F.col("_patched") <= F.col("_alerted"))
        & (F.col("_patched") >= F.col("_alerted") - F.lit(window)),
    )
    return paired.select(*alert.columns, "patch_id", "patch_date", "patch_activity_success")


def start_alert_patch_stream(
    spark: SparkSession,
    alerts_source: str,
    logs_source: str,
    output: str,
    checkpoint: str,
    window: dt.timedelta = dt.timedelta(hours=24),
    lateness: dt.timedelta = dt.timedelta(hours=2),
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Pair alerts with the patches before them while both feeds are still landing."""
    alerts = _file_stream(spark, alerts_source, "rmm_alerts", max_files_per_trigger)
    logs = _file_stream(spark, logs_source, "rmm_activity_logs", max_files_per_trigger)
    return _start(alert_patch_pairs(alerts, logs, window, lateness), output, checkpoint, available_now, name)


def alert_label_rows(alerts: DataFrame) -> DataFrame:
    """Alert key, context class and label of each raw alert row (stateless)."""
    labelled = alert_ops.classify_alerts(alerts, "alertContext")
    return labelled.select(
        F.col("alertUid").alias("alert_uid"), "feed", "page_no", "page_pos", "alert_class", "alert_label"
    )


def start_alert_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
    file_glob: str | None = None,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Label alerts as they land, with the same rules as the batch classifier."""
    alerts = _file_stream(
        spark, source, "rmm_alerts", max_files_per_trigger, file_glob, source_format
    )
    return _start(alert_label_rows(alerts), output, checkpoint, available_now, name)
