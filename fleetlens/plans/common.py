"""Shared inputs of the runnable jobs: run instant, landed tables, staged frames."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import account as account_ops
from fleetlens.operators import activity as activity_ops
from fleetlens.operators import devices as device_ops
from fleetlens.operators import lifecycle as lifecycle_ops
from fleetlens.session import output_root
from fleetlens.sources.landed import read_landed_json, read_table
from fleetlens.sources.sinks import SNAPSHOT_FORMATS, publish_snapshot_and_table

# Lineage constants of the staging jobs: product, subject and origin.
PRODUCT = "rmm"
ORIGIN = "api"
LIFECYCLE_PRODUCT = "os_lifecycle"
ASSET_PRODUCT = "asset_manager"


@dataclass(frozen=True)
class Delivery:
    """Where a job delivers its rows: the current table and, if named, dated snapshots."""

    job: str
    table: str
    subject: str | None = None
    product: str = PRODUCT
    method: str = ORIGIN


def run_as_of(spark: SparkSession) -> dt.datetime:
    """The run instant ('yyyy-MM-dd HH:mm:ss', UTC).

    Taken from the session's ``spark.fleetlens.asOf``, else from the environment's
    ``FLEETLENS_AS_OF``, else the current time in whole seconds.
    """
    text = spark.conf.get("spark.fleetlens.asOf", None) or os.environ.get("FLEETLENS_AS_OF")
    if text:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def snapshot_root(spark: SparkSession) -> str:
    """Folder under which the dated snapshots of every staging job are kept."""
    return output_root(spark) + "/snapshots"


def snapshot_format(spark: SparkSession, job: str) -> str:
    """The format of a job's snapshots: parquet, csv or json.

    ``spark.fleetlens.snapshotFormat.<job>`` sets it for one job and
    ``spark.fleetlens.snapshotFormat`` for all; otherwise it is parquet.
    """
    setting = "spark.fleetlens.snapshotFormat"
    chosen = spark.conf.get(f"{setting}.{job}", None) or spark.conf.get(setting, None) or "parquet"
    if chosen not in SNAPSHOT_FORMATS:
        raise ValueError(f"snapshot format {chosen!r} of {job}: use one of {SNAPSHOT_FORMATS}")
    return chosen


def publish(spark: SparkSession, staged: DataFrame, to: Delivery, as_of: dt.datetime) -> DataFrame:
    """Replace the job's table and write its dated snapshot in the configured format."""
    fmt = snapshot_format(spark, to.job)
    root = snapshot_root(spark)
    return publish_snapshot_and_table(staged, to.table, root, to.product, to.subject, to.method, as_of, fmt)


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table read with its declared schema.

    ``spark.fleetlens.landingFormat`` chooses the landing: ``parquet`` (the
    default; one ``<name>.parquet`` dataset per table) or ``json`` (page
    envelopes and feed documents under ``<name>/``, see ``read_landed_json``).
    """
    if spark.conf.get("spark.fleetlens.landingFormat", "parquet") == "json":
        return read_landed_json(spark, data_dir, name)
    return read_table(spark, data_dir, name)


def staged_devices(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    """Devices as the device staging job writes them (with lineage)."""
    stamp = account_ops.lineage(PRODUCT, "devices", ORIGIN, as_of)
    return device_ops.stage_devices(raw(spark, data_dir, "rmm_devices"), as_of, stamp)


def staged_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support rows as the lifecycle staging job writes them."""
    return lifecycle_ops.stage_lifecycle(raw(spark, data_dir, "eol_windows"))


def normalized_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity-log row, normalized."""
    return activity_ops.normalize_activity_logs(raw(spark, data_dir, "rmm_activity_logs"))


def preset_logs(spark: SparkSession, data_dir: str, preset: str, as_of: dt.datetime) -> DataFrame:
    """Normalized logs of a staging preset window ('patch' 3 days, 'job' 45 days).

    The window is applied to the raw epoch-second dates first, so the Parquet
    scan skips row groups outside it; the exact half-open bounds follow.
    """
    pre = activity_ops.raw_window_filter(raw(spark, data_dir, "rmm_activity_logs"), preset, as_of)
    logs = activity_ops.normalize_activity_logs(pre)
    return activity_ops.filter_activity_logs(logs, **activity_ops.preset_window(preset, as_of))


def staged_patch_logs(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    """Patch logs of the trailing three days, flattened and parsed, with lineage."""
    staged = activity_ops.stage_log_details(preset_logs(spark, data_dir, "patch", as_of))
    return staged.withColumns(account_ops.lineage(PRODUCT, "activity_logs_patch", ORIGIN, as_of))


def staged_job_logs(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    """Job logs of the trailing 45 days, flattened with the job variants, with lineage."""
    staged = activity_ops.stage_log_details(preset_logs(spark, data_dir, "job", as_of), job=True)
    return staged.withColumns(account_ops.lineage(PRODUCT, "activity_logs_job", ORIGIN, as_of))


def distinct_patch_rows(
    spark: SparkSession, data_dir: str, columns: list[str], where=None
) -> DataFrame:
    """``columns`` of one parsed row per distinct id among all 'patch' logs.

    Rows sharing an id are identical copies, so parsing before de-duplicating
    gives the same rows; de-duplicating the few projected columns keeps the
    shuffle narrow (the raw JSON text never crosses it), and the aggregation
    combines map-side, so a hot id costs one row per task. ``install_minutes``
    may be asked for as a column; ``where`` (a Column) filters before the
    shuffle, which is equivalent because copies are identical.
    """
    logs = raw(spark, data_dir, "rmm_activity_logs").where(F.col("category") == "patch")
    staged = activity_ops.stage_log_details(activity_ops.normalize_activity_logs(logs))
    staged = staged.withColumn(
        "install_minutes",
        activity_ops.install_minutes_from_ts(
            F.col("patch_activity_patch_install_start"), F.col("patch_activity_patch_install_end")
        ),
    )
    if where is not None:
        staged = staged.where(where)
    keep = ["id"] + [c for c in columns if c != "id"]
    return staged.select(*keep).dropDuplicates(["id"])
