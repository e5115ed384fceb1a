"""Hardware-asset and accumulating-log jobs over landed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.expressions import null_sentinels
from fleetlens.operators import activity as activity_ops
from fleetlens.operators import reports as report_ops
from fleetlens.operators.account import normalize_assets
from fleetlens.plans.common import (
    ASSET_PRODUCT,
    Delivery,
    raw,
    run_as_of,
    snapshot_format,
    snapshot_root,
    staged_devices,
)
from fleetlens.sources.landed import read_asset_csv
from fleetlens.sources.merge import upsert_by_key
from fleetlens.sources.sinks import replace_table, write_snapshot

ASSETS = Delivery("stage_hardware_assets", "stg_hardware_assets", "hardware_assets", ASSET_PRODUCT, "frontend")


def stage_hardware_assets(spark: SparkSession, csv_path: str) -> DataFrame:
    """Stage a hardware-asset CSV export.

    The snapshot keeps the export's own column names (``uid``); the current
    table renames ``uid`` to ``id``. Returns the current table.
    """
    return _publish_assets(spark, read_asset_csv(spark, csv_path))


def stage_landed_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the hardware-asset export of a landing folder: snapshot and replace the table."""
    return _publish_assets(spark, null_sentinels(raw(spark, data_dir, "asset_export"), [""]))


def _publish_assets(spark: SparkSession, assets: DataFrame) -> DataFrame:
    as_of = run_as_of(spark)
    current = replace_table(normalize_assets(assets), ASSETS.table)
    snapshot = current.withColumnRenamed("id", "uid") if "uid" in assets.columns else current
    fmt = snapshot_format(spark, ASSETS.job)
    write_snapshot(snapshot, snapshot_root(spark), ASSETS.product, ASSETS.subject, ASSETS.method, as_of, fmt)
    return current


def asset_device_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset export against the managed devices, per client and device name."""
    assets = null_sentinels(raw(spark, data_dir, "asset_export"), [""])
    return report_ops.asset_device_reconciliation(assets, staged_devices(spark, data_dir, run_as_of(spark)))


def merge_activity_window(
    spark: SparkSession, raw_window: DataFrame, target: str, run_id: str
) -> DataFrame:
    """Upsert one landed window of raw activity logs into the accumulating table by id."""
    normalized = activity_ops.normalize_activity_logs(raw_window)
    return upsert_by_key(spark, normalized, target, run_id, key="id", date_col="date")
