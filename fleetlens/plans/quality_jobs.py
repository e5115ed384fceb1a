"""Jobs that find what is wrong with the landed data: unreadable values and lost references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.expressions import epoch_millis_to_ts, is_json_object, iso_date
from fleetlens.operators import reports as report_ops
from fleetlens.plans.common import raw
from fleetlens.sources.sinks import replace_table

QUARANTINE_TABLE = "quarantine_unreadable_values"


def quarantine_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed dates and JSON documents that staging reads as NULL; replaces the quarantine table."""
    instants = {
        "rmm_devices": ["lastSeen", "lastReboot", "lastAuditDate", "creationDate"],
        "rmm_alerts": ["timestamp", "resolvedOn"],
    }
    readable = {t: {f: epoch_millis_to_ts(f).isNotNull() for f in fields} for t, fields in instants.items()}
    readable["rmm_alerts"]["alertContext"] = is_json_object(F.col("alertContext"))
    readable["rmm_activity_logs"] = {"details": is_json_object(F.col("details"))}
    no_end = F.col("eol") == "false"  # a release without an end date
    readable["eol_windows"] = {
        "releaseDate": iso_date("releaseDate").isNotNull(),
        "eol": iso_date("eol").isNotNull() | no_end,
    }
    record = {"rmm_devices": "uid", "rmm_alerts": "alertUid", "rmm_activity_logs": "id", "eol_windows": "cycle"}
    found = [
        report_ops.unreadable_values(raw(spark, data_dir, table), table, record[table], fields)
        for table, fields in readable.items()
    ]
    return replace_table(reduce(DataFrame.unionByName, found), QUARANTINE_TABLE)


def orphaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that point to a site or device that is not listed."""
    names = ("rmm_variables", "rmm_devices", "rmm_alerts", "rmm_activity_logs", "rmm_sites")
    variables, devices, alerts, logs, sites = (raw(spark, data_dir, name) for name in names)
    references = {
        "rmm_variables.siteUid": (variables, "siteUid", "id"),
        "rmm_devices.siteUid": (devices, "siteUid", "id"),
        "rmm_alerts.alertSourceInfo.siteUid": (alerts, "alertSourceInfo.siteUid", "alertUid"),
        "rmm_activity_logs.site.id": (logs, "site.id", "id"),
        "rmm_alerts.alertSourceInfo.deviceUid": (alerts, "alertSourceInfo.deviceUid", "alertUid"),
        "rmm_activity_logs.deviceId": (logs, "deviceId", "id"),
    }
    targets = [(sites, "uid"), (sites, "uid"), (sites, "uid"), (sites, "id"), (devices, "uid"), (devices, "id")]
    return report_ops.orphaned_records(references, dict(zip(references, targets, strict=True)))
