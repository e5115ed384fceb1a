"""Declared schemas of the landed vendor documents, as DDL strings.

Every landed table is read with one of these schemas, never inferred, so an
empty landing gives the same columns as a full one. Field names are the
vendor's own (camelCase, including its ``bilingEmail`` spelling).
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import StructType


@lru_cache(maxsize=None)
def as_struct(ddl: str) -> StructType:
    """Parse a DDL schema string (needs an active session; cached per string)."""
    return StructType.fromDDL(ddl)


ACCOUNT = (
    "id BIGINT, uid STRING, name STRING, currency STRING, "
    "descriptor STRUCT<bilingEmail: STRING, deviceLimit: BIGINT, timeZone: STRING>, "
    "devicesStatus STRUCT<numberOfDevices: BIGINT, numberOfOnlineDevices: BIGINT, "
    "numberOfOfflineDevices: BIGINT, numberOfOnDemandDevices: BIGINT, "
    "numberOfManagedDevices: BIGINT>"
)

SITES = (
    "id BIGINT, uid STRING, accountUid STRING, name STRING, description STRING, "
    "notes STRING, onDemand BOOLEAN, splashtopAutoInstall BOOLEAN, "
    "proxySettings STRUCT<host: STRING, password: STRING, type: STRING, port: BIGINT, "
    "username: STRING>, "
    "devicesStatus STRUCT<numberOfDevices: BIGINT, numberOfOnlineDevices: BIGINT, "
    "numberOfOfflineDevices: BIGINT>, "
    "autotaskCompanyName STRING, autotaskCompanyId STRING, portalUrl STRING"
)

VARIABLES = (
    "id BIGINT, siteUid STRING, name STRING, value STRING, masked BOOLEAN"
)

_UDF_FIELDS = ", ".join(f"udf{i}: STRING" for i in range(1, 31))

DEVICES = (
    "id BIGINT, uid STRING, siteId BIGINT, siteUid STRING, siteName STRING, "
    "hostname STRING, intIpAddress STRING, extIpAddress STRING, operatingSystem STRING, "
    "lastLoggedInUser STRING, domain STRING, cagVersion STRING, displayVersion STRING, "
    "description STRING, a64Bit BOOLEAN, rebootRequired BOOLEAN, online BOOLEAN, "
    "suspended BOOLEAN, deleted BOOLEAN, lastSeen BIGINT, lastReboot BIGINT, "
    "lastAuditDate BIGINT, creationDate BIGINT, portalUrl STRING, deviceClass STRING, "
    "snmpEnabled BOOLEAN, softwareStatus STRING, webRemoteUrl STRING, warrantyDate STRING, "
    "deviceType STRUCT<category: STRING, type: STRING>, "
    "antivirus STRUCT<antivirusProduct: STRING, antivirusStatus: STRING>, "
    "patchManagement STRUCT<patchStatus: STRING, patchesApprovedPending: BIGINT, "
    "patchesNotApproved: BIGINT, patchesInstalled: BIGINT>, "
    f"udf STRUCT<{_UDF_FIELDS}>"
)

RESPONSE_ACTION = (
    "STRUCT<actionTime: BIGINT, actionType: STRING, description: STRING, "
    "actionReference: STRING, actionReferenceInt: STRING>"
)

ALERTS = (
    "alertUid STRING, feed STRING, page_no BIGINT, page_pos INT, priority STRING, "
    "diagnostics STRING, resolved BOOLEAN, resolvedBy STRING, resolvedOn BIGINT, "
    "muted BOOLEAN, ticketNumber STRING, timestamp BIGINT, autoresolveMins BIGINT, "
    "alertContext STRING, "
    f"responseActions ARRAY<{RESPONSE_ACTION}>, "
    "alertSourceInfo STRUCT<deviceUid: STRING, deviceName: STRING, siteUid: STRING, "
    "siteName: STRING>, "
    "alertMonitorInfo STRUCT<sendsEmails: BOOLEAN, createsTicket: BOOLEAN>"
)

ACTIVITY_LOGS = (
    "id STRING, entity STRING, category STRING, action STRING, date DOUBLE, "
    "site STRUCT<id: BIGINT, name: STRING>, deviceId BIGINT, hostname STRING, "
    "user STRUCT<id: BIGINT>, details STRING, hasStdOut BOOLEAN, hasStdErr BOOLEAN"
)

# The JSON object inside an activity log's ``details``; keys contain literal dots.
LOG_DETAILS = (
    "`device.hostname` STRING, `device.uid` STRING, entity STRING, "
    "`event.action` STRING, `event.category` STRING, "
    "`patch_activity.action` STRING, `patch_activity.from_cache` BOOLEAN, "
    "`patch_activity.patch_install_end` BIGINT, `patch_activity.patch_install_start` BIGINT, "
    "`patch_activity.patch_uid` STRING, `patch_activity.policy_uid` STRING, "
    "`patch_activity.run_date` BIGINT, `patch_activity.success` BOOLEAN, "
    "`patch_update.end_date` BIGINT, `patch_update.id` STRING, "
    "`patch_update.start_date` BIGINT, `patch_update.title` STRING, "
    "`patch_update.uid` STRING, `site.name` STRING, uid STRING, "
    "`source.forwarded_ip` STRING, `patch_activity.info` STRING, "
    "`patch_activity.result` STRING"
)

# One lifecycle feed row (both the workstation and the server feed).
EOL_WINDOWS = (
    "feed STRING, feed_pos INT, cycle STRING, releaseLabel STRING, releaseDate STRING, "
    "eol STRING, support STRING, latest STRING, link STRING, lts BOOLEAN"
)

SUPPORT_FEED = (
    "feed_pos INT, cycle STRING, releaseDate STRING, support STRING, eol STRING, "
    "lts BOOLEAN, link STRING"
)

EOL_PRODUCTS = "position INT, product STRING"

ASSET_COLUMNS = [
    "uid",
    "AssignedTo",
    "Expires",
    "HasInitiative",
    "Manufacturer",
    "Model",
    "Purchased",
    "RenewalAvailable",
    "Type",
    "User",
    "SerialNumber",
    "DeviceName",
    "Notes",
]

ASSET_EXPORT = ", ".join(f"`{c}` STRING" for c in ASSET_COLUMNS)

# Landed table name -> declared schema (DDL).
RAW_TABLES = {
    "rmm_account": ACCOUNT,
    "rmm_sites": SITES,
    "rmm_variables": VARIABLES,
    "rmm_devices": DEVICES,
    "rmm_alerts": ALERTS,
    "rmm_activity_logs": ACTIVITY_LOGS,
    "eol_windows": EOL_WINDOWS,
    "support_feed": SUPPORT_FEED,
    "eol_products": EOL_PRODUCTS,
    "asset_export": ASSET_EXPORT,
}
