"""Jobs over the whole history: alerts against patches, episodes, streaks and device profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import alerts as alert_ops
from fleetlens.operators import history as history_ops
from fleetlens.operators import marts as mart_ops
from fleetlens.operators import reports as report_ops
from fleetlens.operators import timeline
from fleetlens.plans.common import (
    distinct_patch_rows,
    raw,
    run_as_of,
    staged_devices,
    staged_lifecycle,
)
from fleetlens.plans.device_jobs import DEVICES
from fleetlens.sources.sinks import read_snapshot_history, read_snapshot_times

EPISODE_GAP = dt.timedelta(hours=24)


def alert_preceding_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert with the last patch attempt on its device before it."""
    alerts = alert_ops.normalize_alerts(raw(spark, data_dir, "rmm_alerts"))
    columns = ["device_uid", "date", "patch_activity_kb_id", "patch_activity_success"]
    tried = F.col("patch_activity_success").isNotNull()
    return timeline.join_preceding(
        alerts.select(*alert_ops.ALERT_KEY, "device_uid", "timestamp"),
        distinct_patch_rows(spark, data_dir, columns, where=tried),
        key="device_uid",
        left_time="timestamp",
        right_time="date",
        right_order="id",
        take={
            "id": "patch_id",
            "date": "patch_date",
            "patch_activity_kb_id": "patch_activity_kb_id",
            "patch_activity_success": "patch_activity_success",
        },
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated alerts of one kind on a device as episodes with start, end and count."""
    labelled = alert_ops.classify_alerts(alert_ops.normalize_alerts(raw(spark, data_dir, "rmm_alerts")))
    return report_ops.alert_episodes(labelled, EPISODE_GAP)


def patch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose newest patch attempts all failed: how many, since when, and why last."""
    columns = ["device_uid", "date", "patch_activity_success", "patch_activity_hresult"]
    return report_ops.patch_failure_streaks(distinct_patch_rows(spark, data_dir, columns))


def device_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is known of each device: client, end-of-life state, staleness, alerts, patches."""
    as_of = run_as_of(spark)
    devices = staged_devices(spark, data_dir, as_of)
    return report_ops.device_health_profile(
        devices,
        mart_ops.device_lifecycle_mart(devices, staged_lifecycle(spark, data_dir), as_of),
        alert_ops.normalize_alerts(raw(spark, data_dir, "rmm_alerts")),
        distinct_patch_rows(spark, data_dir, ["device_uid", "date", "patch_activity_success"]),
    )


def device_status_changes(spark: SparkSession, snapshots: str) -> DataFrame:
    """Devices that appeared, vanished or changed staleness between dated snapshots."""
    source = (spark, snapshots, DEVICES.product, DEVICES.subject, DEVICES.method)
    return history_ops.device_status_changes(read_snapshot_history(*source), read_snapshot_times(*source))


def patch_events_with_past_state(spark: SparkSession, data_dir: str, snapshots: str) -> DataFrame:
    """Every patch event with the staleness its device had then, from the dated snapshots."""
    source = (spark, snapshots, DEVICES.product, DEVICES.subject, DEVICES.method)
    events = distinct_patch_rows(spark, data_dir, ["date", "device_uid", "patch_activity_success"])
    return history_ops.state_at_events(events, read_snapshot_history(*source), read_snapshot_times(*source))
