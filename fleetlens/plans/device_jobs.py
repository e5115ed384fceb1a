"""Device jobs: staging, per-column views, the device mart and device reports.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
tables, and returns a DataFrame. The per-column views are projections of the
staged devices; Catalyst prunes the scan to the columns each one needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

from fleetlens.functions.expressions import null_sentinels as replace_sentinels
from fleetlens.operators import account as account_ops
from fleetlens.operators import devices as device_ops
from fleetlens.operators import marts as mart_ops
from fleetlens.operators import reports as report_ops
from fleetlens.plans.common import (
    ORIGIN,
    PRODUCT,
    Delivery,
    publish,
    raw,
    run_as_of,
    snapshot_root,
    staged_devices,
    staged_lifecycle,
)
from fleetlens.sources import sinks
from fleetlens.sources.sinks import SNAPSHOT_FORMATS, read_snapshot, snapshot_path

DEVICES = Delivery("stage_devices", "stg_rmm_devices", "devices")


def _devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_devices(spark, data_dir, run_as_of(spark))


def normalize_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device records flattened: hostname, dates, type, antivirus, patch counts, user fields."""
    return device_ops.normalize_devices(raw(spark, data_dir, "rmm_devices"), run_as_of(spark))


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened devices with the feed's 'null' and '' cells read as NULL."""
    return replace_sentinels(normalize_devices(spark, data_dir), device_ops.DEVICE_NULL_SENTINELS)


def server_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each device is a server, from its device category."""
    return normalize_devices(spark, data_dir).select("id", "uid", "category", "is_server")


def humanize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antivirus and patch status codes as spaced words."""
    devices = normalize_devices(spark, data_dir)
    return devices.select("id", "uid", "antivirus_status", "patch_status")


def adjusted_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last sighting, counting online devices as seen at the run time."""
    return _devices(spark, data_dir).select("id", "uid", "online", "last_seen", "adjusted_last_seen")


def patch_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed share of installed and approved-pending patches."""
    return _devices(spark, data_dir).select(
        "id", "uid", "patches_installed", "patches_approved_pending", "patch_status_percentage"
    )


def staleness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """No audit, no sighting and no reboot in the 30 days before the run."""
    return _devices(spark, data_dir).select(
        "id", "uid", "no_audit_last_30_days", "offline_last_30_days", "no_reboot_last_30_days"
    )


def parse_os_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """OS name, build and short release token from the OS text."""
    return _devices(spark, data_dir).select(
        "id", "uid", "operating_system", "os_name", "os_build", "release_info"
    )


def classify_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """OS family, Windows edition and long-term-servicing flag."""
    return _devices(spark, data_dir).select(
        "id", "uid", "operating_system", "os_type", "os_release_edition", "os_is_lts"
    )


def cloud_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud workspace tags from the hostname."""
    return _devices(spark, data_dir).select(
        "id", "uid", "hostname", "cloud_category", "cloud_type"
    )


def stage_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage devices: flatten, enrich, stamp lineage, snapshot and replace the table."""
    as_of = run_as_of(spark)
    return publish(spark, _devices(spark, data_dir), DEVICES, as_of)


def device_lifecycle_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which devices run an end-of-life OS, with their patch and staleness status."""
    as_of = run_as_of(spark)
    return mart_ops.device_lifecycle_mart(
        staged_devices(spark, data_dir, as_of), staged_lifecycle(spark, data_dir), as_of
    )


def eol_devices_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: devices and devices on an end-of-life OS."""
    return report_ops.eol_devices_by_client(device_lifecycle_mart(spark, data_dir))


def os_release_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per OS family, release and edition: devices and devices past end of life."""
    return report_ops.os_release_summary(device_lifecycle_mart(spark, data_dir))


def site_device_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: reported device count against the device rows actually landed."""
    sites = account_ops.normalize_sites(raw(spark, data_dir, "rmm_sites"))
    return report_ops.site_device_reconciliation(sites, _devices(spark, data_dir))


def patch_compliance_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: device rows, mean patch percentage and stale-device counts."""
    return report_ops.patch_compliance_by_client(_devices(spark, data_dir))


def compliance_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch and staleness compliance from the whole fleet down to client, OS and edition."""
    return report_ops.compliance_by_level(_devices(spark, data_dir))


def stale_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with at least one 30-day staleness flag."""
    return report_ops.stale_devices(_devices(spark, data_dir))


def lifecycle_unmatched_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows devices whose OS keys match no support row."""
    return mart_ops.lifecycle_unmatched_devices(
        _devices(spark, data_dir), staged_lifecycle(spark, data_dir)
    )


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged devices as a dated snapshot in each format and prove the round trip.

    One row per format: the relative path, rows read back and whether they equal
    the staged rows as a bag (timestamps to the microsecond). Devices are
    staged for the Parquet snapshot, which is checked against them; the other
    formats are written from that snapshot and compared with it.
    """
    as_of = run_as_of(spark)
    # Its own root, so the check never races the device staging job's snapshot.
    root = snapshot_root(spark) + "/round_trip"
    staged = _devices(spark, data_dir)
    # The staged rows' fingerprint is observed while the Parquet snapshot is
    # written, so the devices are staged once.
    seen = Observation(f"staged_devices_{uuid.uuid4().hex}")
    observed = staged.observe(seen, *sinks.fingerprint_columns(staged))
    parquet_path = sinks.write_snapshot(observed, root, PRODUCT, "devices", ORIGIN, as_of, "parquet")
    staged_print = (seen.get["n"], seen.get["a"], seen.get["b"])
    written = read_snapshot(spark, parquet_path, "parquet", staged).select(*staged.columns)
    # Parquet is checked against the staged rows themselves, the other formats
    # against the Parquet snapshot (equal to them when that holds). Bags are
    # compared by fingerprint: one aggregation each, no shuffle of the rows.
    written_print = sinks.bag_fingerprint(written)
    rows = []
    for fmt in SNAPSHOT_FORMATS:
        path = parquet_path
        expected = staged_print
        back_print = written_print
        if fmt != "parquet":
            path = sinks.write_snapshot(written, root, PRODUCT, "devices", ORIGIN, as_of, fmt)
            back = read_snapshot(spark, path, fmt, written).select(*written.columns)
            expected = written_print
            back_print = sinks.bag_fingerprint(back)
        rows.append(
            (
                fmt,
                snapshot_path(PRODUCT, "devices", ORIGIN, as_of, fmt),
                back_print[0],
                back_print == expected,
            )
        )
    return spark.createDataFrame(
        rows, "format string, path string, row_count bigint, values_equal boolean"
    )
