"""Streaming jobs run to completion over the landed tables.

The stream consumes everything landed so far (``availableNow``), and the result is
read back from the file sink. With ``spark.fleetlens.streamRoot`` set, output and
checkpoint stay there and the next run adds only what landed since; otherwise each
run starts afresh in its own folder under the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.common import raw
from fleetlens.session import work_dir
from fleetlens.streaming.streams import (
    patch_log_rows,
    start_alert_stream,
    start_patch_log_stream,
)


def _landing(spark: SparkSession, data_dir: str, table: str) -> dict:
    """Where and how a table lands, following ``spark.fleetlens.landingFormat``."""
    if spark.conf.get("spark.fleetlens.landingFormat", "parquet") == "json":
        return {"source": f"{data_dir.rstrip('/')}/{table}", "source_format": "json"}
    # One file or a folder of part files.
    return {"source": f"{data_dir.rstrip('/')}/{table}.parquet*"}


def _base(spark: SparkSession, job: str) -> str:
    """Where a stream keeps its output and checkpoint; a set root makes it resume."""
    root = spark.conf.get("spark.fleetlens.streamRoot", None)
    return f"{root.rstrip('/')}/{job}" if root else work_dir(spark, job)


def patch_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch activity staged from the activity-log table read as a stream, once per id."""
    base = _base(spark, "patch_log_stream")
    landing = _landing(spark, data_dir, "rmm_activity_logs")
    source = landing.pop("source")
    query = start_patch_log_stream(
        spark, source, f"{base}/out", f"{base}/checkpoint", **landing
    )
    query.awaitTermination()
    schema = patch_log_rows(raw(spark, data_dir, "rmm_activity_logs")).schema
    return spark.read.schema(schema).parquet(f"{base}/out")


def alert_stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert labels from the alert table read as a stream."""
    base = _base(spark, "alert_stream_classify")
    landing = _landing(spark, data_dir, "rmm_alerts")
    source = landing.pop("source")
    query = start_alert_stream(spark, source, f"{base}/out", f"{base}/checkpoint", **landing)
    query.awaitTermination()
    return spark.read.schema(
        "alert_uid STRING, feed STRING, page_no BIGINT, page_pos INT, alert_class STRING, "
        "alert_label STRING"
    ).parquet(f"{base}/out")

