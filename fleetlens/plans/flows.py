"""A whole refresh: every staging job for one run instant, then the marts, with a report.

The marts are rebuilt from the current staging tables (not from the landing),
so they read exactly what the staging jobs published, as a scheduled mart
refresh would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import marts as mart_ops
from fleetlens.plans import (
    account_jobs,
    activity_jobs,
    alert_jobs,
    asset_jobs,
    device_jobs,
    lifecycle_jobs,
)
from fleetlens.plans.common import Delivery, run_as_of, snapshot_format, snapshot_root
from fleetlens.sources.sinks import read_snapshot, replace_table, snapshot_path

DEVICE_MART = Delivery("device_lifecycle_mart", "mart_devices_lifecycle")
PATCH_MART = Delivery("patch_events_mart", "mart_patch_events")

STAGING_JOBS = {
    account_jobs.ACCOUNT: account_jobs.stage_account,
    account_jobs.SITES: account_jobs.stage_sites,
    account_jobs.VARIABLES: account_jobs.stage_variables,
    device_jobs.DEVICES: device_jobs.stage_devices,
    activity_jobs.PATCH_LOGS: activity_jobs.stage_patch_logs,
    activity_jobs.JOB_LOGS: activity_jobs.stage_job_logs,
    alert_jobs.ALERTS: alert_jobs.stage_alerts,
    lifecycle_jobs.LIFECYCLE: lifecycle_jobs.stage_lifecycle,
    asset_jobs.ASSETS: asset_jobs.stage_landed_assets,
}

REPORT = "job string, row_count bigint, snapshot_format string, snapshot_rows bigint"
AS_OF = "spark.fleetlens.asOf"


def build_marts(spark: SparkSession) -> None:
    """Replace both mart tables from the current staging tables."""
    as_of = run_as_of(spark)
    devices = spark.table(device_jobs.DEVICES.table)
    lifecycle = spark.table(lifecycle_jobs.LIFECYCLE.table)
    patch_logs = spark.table(activity_jobs.PATCH_LOGS.table)
    replace_table(mart_ops.device_lifecycle_mart(devices, lifecycle, as_of), DEVICE_MART.table)
    replace_table(mart_ops.patch_events_mart(patch_logs, devices, lifecycle, as_of), PATCH_MART.table)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every staging job for one instant, then both marts; report what each published.

    One row per job: the rows read back from its table and, for jobs that keep history, the
    format of its snapshot and the rows read back from that. Formats come from
    ``spark.fleetlens.snapshotFormat[.<job>]`` and are checked before anything is written.
    Every table is replaced in full and only once its new rows are complete, so a run that
    fails leaves the former tables, and a second run for the same instant changes nothing.
    """
    for delivery in STAGING_JOBS:
        snapshot_format(spark, delivery.job)
    # Without a set instant each job would take its own.
    instant, given = run_as_of(spark), spark.conf.get(AS_OF, None)
    spark.conf.set(AS_OF, instant.strftime("%Y-%m-%d %H:%M:%S"))
    try:
        for job in STAGING_JOBS.values():
            job(spark, data_dir)
        build_marts(spark)
        report = [_published(spark, delivery) for delivery in (*STAGING_JOBS, DEVICE_MART, PATCH_MART)]
    finally:
        if given is None:
            spark.conf.unset(AS_OF)
        else:
            spark.conf.set(AS_OF, given)
    return spark.createDataFrame(report, REPORT)


def _published(spark: SparkSession, delivery: Delivery) -> tuple:
    """The job's line of the report, counted from what can be read back."""
    table = spark.table(delivery.table)
    if not delivery.subject:
        return delivery.job, table.count(), None, None
    fmt = snapshot_format(spark, delivery.job)
    path = snapshot_path(delivery.product, delivery.subject, delivery.method, run_as_of(spark), fmt)
    snapshot = read_snapshot(spark, f"{snapshot_root(spark)}/{path}", fmt, table)
    return delivery.job, table.count(), fmt, snapshot.count()
