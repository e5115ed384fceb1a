"""Device staging: flatten the vendor record and derive compliance columns.

Every transform is a projection, so staging devices is one scan and one
pipelined stage with no shuffle, whatever the fleet size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import patterns as P
from fleetlens.functions.expressions import (
    as_of_literal,
    ascii_word_boundaries,
    epoch_millis_to_ts,
    extract_group,
    null_sentinels,
    trim_whitespace,
)

STALE_DAYS = 30

# Whole-cell strings the device feed uses for "no value".
DEVICE_NULL_SENTINELS = ["null", ""]


def server_flag(category: Column) -> Column:
    """True when the device category mentions 'server' in any case; NULL gives false."""
    return F.coalesce(F.lower(category).contains("server"), F.lit(False))


def humanize_status(status: Column) -> Column:
    """'RunningAndUpToDate' -> 'Running And Up To Date'.

    One space goes before every ASCII capital that is not the first character,
    then spaces are trimmed at both ends. NULL or '' gives NULL.
    """
    spaced = F.regexp_replace(status, r"(?<!^)(?=[A-Z])", " ")
    return F.when(status.isNotNull() & (status != ""), F.trim(spaced))


def adjusted_last_seen(online: Column, last_seen: Column, as_of: dt.datetime) -> Column:
    """Online devices count as seen at the run time; others keep their last sighting."""
    return F.when(online, as_of_literal(as_of)).otherwise(last_seen)


def patch_percentage(installed: Column, pending: Column) -> Column:
    """Installed share of installed + approved-pending patches, in percent.

    Two decimals, half to even on the exact decimal ratio; 0.0 when both are 0;
    NULL when either count is NULL.
    """
    total = installed + pending
    # decimal(20,0) operands keep 14 fraction digits in the quotient, so a true
    # .xx5 tie is exact and bround settles it half to even.
    ratio = (
        installed.cast("decimal(20,0)")
        * F.lit(100).cast("decimal(3,0)")
        / total.cast("decimal(20,0)")
    )
    return (
        F.when(installed.isNull() | pending.isNull(), F.lit(None).cast("double"))
        .when(total == 0, F.lit(0.0))
        .otherwise(F.bround(ratio, 2).cast("double"))
    )


def stale_flag(ts: Column, as_of: dt.datetime, days: int = STALE_DAYS) -> Column:
    """1 when ``ts`` is strictly before ``as_of - days``; otherwise (NULL included) 0."""
    cutoff = F.timestamp_add("DAY", F.lit(-days), as_of_literal(as_of))
    return F.when(ts < cutoff, F.lit(1)).otherwise(F.lit(0))


def parse_os_version(os_text: Column) -> dict[str, Column]:
    """OS build, the name before it and the short release token (10, 2019, 2012 R2)."""
    return {
        "os_build": extract_group(os_text, P.OS_BUILD),
        "os_name": extract_group(os_text, P.OS_NAME, may_be_empty=True),
        "release_info": trim_whitespace(extract_group(os_text, P.OS_RELEASE)),
    }


def classify_os(os_text: Column) -> dict[str, Column]:
    """OS family, Windows edition and long-term-servicing flag; first match wins."""
    low = F.lower(F.coalesce(os_text, F.lit("")))
    os_type = (
        F.when(low.contains("windows"), F.lit("Microsoft"))
        .when(low.contains("linux"), F.lit("Linux"))
        .when(low.contains("mac"), F.lit("MacOS"))
        .otherwise(F.lit("Unknown"))
    )
    workstation = (
        low.contains(" pro")
        | low.contains(" home")
        | low.contains(" workstations")
        | low.contains(" business")
    )
    edition = (
        F.when(workstation, F.lit("Workstation"))
        .when(low.contains("enterprise"), F.lit("Enterprise"))
        .when(low.contains("iot"), F.lit("IoT"))
        .otherwise(F.lit("Standard"))
    )
    return {
        "os_type": os_type,
        "os_release_edition": F.when(os_type == "Microsoft", edition),
        "os_is_lts": low.contains(" lts"),
    }


def cloud_tags(hostname: Column) -> dict[str, Column]:
    """AWS workspace tags for hostnames starting EC2AMAZ, WSAMZN or IP- at a word boundary."""
    is_cloud = F.coalesce(hostname.rlike(ascii_word_boundaries(P.CLOUD_HOST)), F.lit(False))
    return {
        "cloud_category": F.when(is_cloud, F.lit("AWS")),
        "cloud_type": F.when(is_cloud, F.lit("Workspace")),
    }


# Top-level vendor fields copied as they are, (vendor name, staged name), in
# output order around the hostname and the four dates.
DEVICE_RENAMES = [
    ("id", "id"),
    ("uid", "uid"),
    ("siteId", "site_id"),
    ("siteUid", "site_uid"),
    ("siteName", "site_name"),
    ("intIpAddress", "int_ip_address"),
    ("extIpAddress", "ext_ip_address"),
    ("operatingSystem", "operating_system"),
    ("lastLoggedInUser", "last_logged_in_user"),
    ("domain", "domain"),
    ("cagVersion", "cag_version"),
    ("displayVersion", "display_version"),
    ("description", "description"),
    ("a64Bit", "a_64_bit"),
    ("rebootRequired", "reboot_required"),
    ("online", "online"),
    ("suspended", "suspended"),
    ("deleted", "deleted"),
]
DEVICE_RENAMES_AFTER_DATES = [
    ("portalUrl", "portal_url"),
    ("deviceClass", "device_class"),
    ("snmpEnabled", "snmp_enabled"),
    ("softwareStatus", "software_status"),
    ("webRemoteUrl", "web_remote_url"),
    ("warrantyDate", "warranty_date"),
]


def normalize_devices(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Flatten raw device records into snake_case columns.

    Upper-cases the hostname, converts the four epoch-ms dates, spreads device
    type, antivirus, patch counts and the 30 user fields, and adds
    ``is_server`` and ``adjusted_last_seen``.
    """
    dev_type = F.col("deviceType")
    av = F.col("antivirus")
    pm = F.col("patchManagement")
    last_seen = epoch_millis_to_ts("lastSeen")
    renamed = raw.selectExpr(
        "*",
        *[
            f"`{src}` AS `{dst}`"
            for src, dst in DEVICE_RENAMES + DEVICE_RENAMES_AFTER_DATES
            if src != dst
        ],
    )
    cols = [F.col(dst) for _, dst in DEVICE_RENAMES[:5]]
    cols += [
        F.upper("hostname").alias("hostname"),
        *[F.col(dst) for _, dst in DEVICE_RENAMES[5:]],
        last_seen.alias("last_seen"),
        epoch_millis_to_ts("lastReboot").alias("last_reboot"),
        epoch_millis_to_ts("lastAuditDate").alias("last_audit_date"),
        epoch_millis_to_ts("creationDate").alias("creation_date"),
        *[F.col(dst) for _, dst in DEVICE_RENAMES_AFTER_DATES],
        dev_type["category"].alias("category"),
        dev_type["type"].alias("type"),
        server_flag(dev_type["category"]).alias("is_server"),
        av["antivirusProduct"].alias("antivirus_product"),
        humanize_status(av["antivirusStatus"]).alias("antivirus_status"),
        humanize_status(pm["patchStatus"]).alias("patch_status"),
        pm["patchesApprovedPending"].alias("patches_approved_pending"),
        pm["patchesNotApproved"].alias("patches_not_approved"),
        pm["patchesInstalled"].alias("patches_installed"),
        adjusted_last_seen(F.col("online"), last_seen, as_of).alias("adjusted_last_seen"),
    ]
    cols += [F.col(f"udf.udf{i}").alias(f"udf{i}") for i in range(1, 31)]
    cols.append(F.col("udf.udf10").alias("local_timezone"))
    return renamed.select(*cols)


def enrich_devices(devices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Patch share, staleness flags, sentinel clean-up, OS parsing and cloud tags.

    Runs after ``normalize_devices`` (and lineage). The 'null' / '' sentinels are
    cleared before the OS text is parsed, so they act as missing values.
    """
    scored = devices.withColumns(
        {
            "patch_status_percentage": patch_percentage(
                F.col("patches_installed"), F.col("patches_approved_pending")
            ),
            "no_audit_last_30_days": stale_flag(F.col("last_audit_date"), as_of),
            "offline_last_30_days": stale_flag(F.col("adjusted_last_seen"), as_of),
            "no_reboot_last_30_days": stale_flag(F.col("last_reboot"), as_of),
        }
    )
    cleaned = null_sentinels(scored, DEVICE_NULL_SENTINELS)
    os_text = F.col("operating_system")
    derived = {}
    derived.update(parse_os_version(os_text))
    derived.update(classify_os(os_text))
    derived.update(cloud_tags(F.col("hostname")))
    return cleaned.withColumns(derived)


def stage_devices(raw: DataFrame, as_of: dt.datetime, lineage: dict[str, Column] | None = None) -> DataFrame:
    """The full device staging transform: normalize, stamp lineage, enrich."""
    normalized = normalize_devices(raw, as_of)
    if lineage:
        normalized = normalized.withColumns(lineage)
    return enrich_devices(normalized, as_of)
