"""Reporting marts: devices against OS support dates, and patch events.

The lifecycle table is small reference data; it is broadcast after a row
count proves it small. Devices join the (much larger) patch logs on the device
uid: broadcast when a count proves the device side small, otherwise a shuffle
join in which the logs of hot devices (one busy device may hold a large share)
are split off and joined by broadcast of just those devices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.expressions import as_of_date_literal
from fleetlens.operators.activity import install_minutes_from_ts
from fleetlens.operators.distributed import (
    broadcast_if_small,
    join_splitting_hot_keys,
    number_rows,
)

LIFECYCLE_KEYS = ["os_build", "is_server", "release_info", "os_release_edition", "os_is_lts"]

# Device rows above which the device side of the patch mart is not broadcast,
# and log rows above which one device counts as hot in the shuffle join.
DEVICE_BROADCAST_ROWS = 200_000
HOT_DEVICE_ROWS = 1_000_000

# (staged column, display name) of the device mart, in output order.
DEVICE_MART_COLUMNS = [
    ("id", "id"),
    ("uid", "UID"),
    ("hostname", "Hostname"),
    ("site_name", "Client"),
    ("category", "Category"),
    ("cloud_category", "Cloud Category"),
    ("cloud_type", "Cloud Type"),
    ("os_name", "OS"),
    ("os_type", "OS Type"),
    ("os_build", "OS Build Version"),
    ("eol_date", "OS EOL Date"),
    ("is_eol", "Is EOL"),
    ("os_is_lts", "OS is LTS"),
    ("is_server", "Is Server"),
    ("os_release_edition", "OS Release Edition"),
    ("release_info", "OS Release Info"),
    ("last_reboot", "Last Reboot"),
    ("no_reboot_last_30_days", "No Reboot Last 30 Days"),
    ("offline_last_30_days", "Offline Greater than 30 Days"),
    ("no_audit_last_30_days", "No Audit Last 30 Days"),
    ("online", "Is Online"),
    ("adjusted_last_seen", "Last Seen"),
    ("last_audit_date", "Last Audit"),
    ("creation_date", "Device Onboard Date"),
    ("local_timezone", "Local Timezone"),
    ("web_remote_url", "Web Remote URL"),
    ("patches_approved_pending", "Patches Pending"),
    ("patches_installed", "Patches Installed"),
    ("patch_status", "Patch Status"),
    ("patch_status_percentage", "Patch Status Percentage"),
]

# (source column, display name) of the patch-event mart after the row number.
PATCH_MART_COLUMNS = [
    ("id", "Activity ID"),
    ("action", "Activity Action"),
    ("date", "Activity Date"),
    ("site_name", "Client"),
    ("device_uid", "Device UID"),
    ("device_hostname", "Hostname"),
    ("os_name", "OS"),
    ("os_type", "OS Type"),
    ("os_build", "OS Build Version"),
    ("lc_eol_date", "OS EOL Date"),
    ("is_eol", "Is EOL"),
    ("lc_os_is_lts", "OS is LTS"),
    ("local_timezone", "Local Timezone"),
    ("last_reboot", "Last Reboot"),
    ("type", "Device Type"),
    ("creation_date", "Device Creation Date"),
    ("patch_status", "Patch Status"),
    ("patch_status_percentage", "Patch Status Percentage"),
    ("patches_approved_pending", "Patches Approved Pending"),
    ("patch_activity_patch_title", "Patch Title"),
    ("source_forwarded_ip", "Source IP"),
    ("patch_activity_hresult", "HResult"),
    ("patch_activity_kb_id", "Patch KB"),
    ("patch_activity_action", "Patch Activity Action"),
    ("patch_activity_success", "Patch Successful"),
    ("install_minutes", "Patch Install Time (in minutes)"),
    ("last_audit_date", "Last Audit Date"),
    ("no_audit_last_30_days", "No Audit Last 30 Days"),
    ("offline_last_30_days", "Offline Last 30 Days"),
    ("no_reboot_last_30_days", "No Reboot Last 30 Days"),
]

MINUTES = "Patch Install Time (in minutes)"


def eol_flag(eol_date, as_of: dt.datetime, missing_is_eol: bool):
    """``eol_date <= run date``; a missing date counts as ``missing_is_eol``."""
    return F.coalesce(eol_date <= as_of_date_literal(as_of), F.lit(missing_is_eol))


def device_lifecycle_mart(devices: DataFrame, lifecycle: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every staged device with the support row of its exact OS keys (LEFT join).

    NULL keys never match. Unmatched devices, Linux and macOS included, count as
    end of life. Duplicate support keys repeat the device, as in the source.
    """
    lc = broadcast_if_small(lifecycle.select(*LIFECYCLE_KEYS, "eol_date"))
    d = devices.alias("d")
    joined = d.join(
        lc.alias("l"),
        [F.col(f"d.{k}") == F.col(f"l.{k}") for k in LIFECYCLE_KEYS],
        "left",
    )
    projected = joined.select(
        *[F.col(f"d.{c}") for c, _ in DEVICE_MART_COLUMNS if c not in ("eol_date", "is_eol")],
        F.col("l.eol_date").alias("eol_date"),
        eol_flag(F.col("l.eol_date"), as_of, True).alias("is_eol"),
    )
    return projected.select(*[F.col(c).alias(name) for c, name in DEVICE_MART_COLUMNS])


def lifecycle_unmatched_devices(devices: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Windows devices whose OS keys match no support row (NULL never equals)."""
    lc = broadcast_if_small(lifecycle.select(*LIFECYCLE_KEYS))
    d = devices.where(F.col("os_type") == "Microsoft").alias("d")
    unmatched = d.join(
        lc.alias("l"),
        [F.col(f"d.{k}") == F.col(f"l.{k}") for k in LIFECYCLE_KEYS],
        "left_anti",
    )
    return unmatched.select(
        "id", "uid", "hostname", "site_name", "operating_system", *LIFECYCLE_KEYS
    )


def _patch_event_rows(
    patch_logs: DataFrame, devices: DataFrame, lifecycle: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Patch logs joined to their device and to every support row of the device's build."""
    device_cols = [
        "uid", "os_name", "os_type", "os_build", "local_timezone", "last_reboot", "type",
        "creation_date", "patch_status", "patch_status_percentage",
        "patches_approved_pending", "last_audit_date", "no_audit_last_30_days",
        "offline_last_30_days", "no_reboot_last_30_days",
    ]
    dev = devices.select(F.col("uid").alias("_device_uid"), *device_cols[1:])
    lc = broadcast_if_small(
        lifecycle.select(
            "os_build",
            F.col("eol_date").alias("lc_eol_date"),
            F.col("os_is_lts").alias("lc_os_is_lts"),
            F.col("is_server").alias("lc_is_server"),
            F.col("cycle").alias("lc_cycle"),
        )
    )
    logs = patch_logs.withColumn(
        "install_minutes",
        install_minutes_from_ts(
            F.col("patch_activity_patch_install_start"), F.col("patch_activity_patch_install_end")
        ),
    )
    if dev.limit(DEVICE_BROADCAST_ROWS + 1).count() <= DEVICE_BROADCAST_ROWS:
        with_device = logs.join(F.broadcast(dev), logs["device_uid"] == dev["_device_uid"], "inner")
    else:
        # Too many devices to broadcast: one busy device must not land its
        # logs in one task, so hot device keys are split off and broadcast.
        with_device = join_splitting_hot_keys(
            logs, dev, "device_uid", "_device_uid", hot_rows=HOT_DEVICE_ROWS
        )
    joined = with_device.join(lc, "os_build")
    return joined.withColumn("is_eol", eol_flag(F.col("lc_eol_date"), as_of, False))


def patch_events_mart(
    patch_logs: DataFrame, devices: DataFrame, lifecycle: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Staged patch logs with their device and every support row of the same build.

    INNER joins: logs without a listed device, or whose build has no support
    row, drop out; a build with several support rows repeats the event. ``id``
    numbers the rows 1..n by activity id, ties broken by the support row's
    server flag and cycle; the numbering runs in parallel (no global window).
    """
    rows = _patch_event_rows(patch_logs, devices, lifecycle, as_of)
    shaped = rows.select(
        *[F.col(c).alias(name) for c, name in PATCH_MART_COLUMNS],
        F.col("lc_is_server").alias("_lc_is_server"),
        F.col("lc_cycle").alias("_lc_cycle"),
        # Tells copies apart, so that they need no grouping; the numbering freezes it first.
        F.monotonically_increasing_id().alias("_row"),
    )
    order = ["Activity ID", "_lc_is_server", "_lc_cycle", "_row"]
    numbered = number_rows(shaped, [(c, False, False) for c in order], name="id", unique=True)
    return numbered.select("id", *[name for _, name in PATCH_MART_COLUMNS])


def slowest_patch_installs(mart: DataFrame) -> DataFrame:
    """The patch-event mart ranked by install time, longest first, unknown times first.

    ``sort_rank`` (1..n) carries the order, ties broken by the mart ``id``.
    """
    ranked = number_rows(mart, [(MINUTES, True, False), ("id", False, False)], name="sort_rank", unique=True)
    return ranked.select("sort_rank", *mart.columns)
