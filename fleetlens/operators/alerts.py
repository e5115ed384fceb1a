"""Alerts: normalize both feeds, apply the resolved look-back, and label each alert.

Alert context is a JSON object whose ``@class`` decides its keys. It is parsed
once per row into a struct of the known keys; every facet (summary, label,
status text) is then a column expression, so the whole alert pipeline is one
projection per row and needs no self-joins.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from fleetlens.functions import patterns as P
from fleetlens.functions.expressions import (
    as_of_literal,
    epoch_millis_to_ts,
    extract_group,
    json_object,
    null_sentinels,
    trim_whitespace,
)

ALERT_KEY = ["alert_uid", "feed", "page_no", "page_pos"]

# Context keys spread into columns, in output order.
CONTEXT_KEYS = [
    "@class",
    "samples",
    "diskName",
    "totalVolume",
    "freeSpace",
    "percentage",
    "type",
    "serviceName",
    "status",
    "lastTriggered",
]

# Context classes that have a summary.
SCRIPT_CTX = "comp_script_ctx"
DISK_CTX = "perf_disk_usage_ctx"
RESOURCE_CTX = "perf_resource_usage_ctx"
OFFLINE_CTX = "online_offline_status_ctx"
SERVICE_CTX = "srvc_status_ctx"

# The action written for an alert whose action list is missing.
DEFAULT_RESPONSE_ACTIONS = (
    '[{"action_time": 0, "action_type": null, "description": null, '
    '"action_reference": null, "action_reference_int": null}]'
)

UNKNOWN_RESOLVER = "UNKNOWN"
ALERT_NULL_SENTINELS = ["nan"]

# Sample texts that identify alert causes.
BACKUP_FAILED_STATUS = "Manual Maintenance"
FIREWALL_ZONE_STATUS = "Domain Zone DISABLED!"
ATERA_STATUS = "Atera Agent is not running."
COMPETITOR_ALERTS = [
    "Healthy",
    "Unsupported OS. Requires Server 2012 and up or Windows 8.1 and up.",
]

NORMALIZED_COLUMNS = [
    "alert_uid",
    "feed",
    "page_no",
    "page_pos",
    "priority",
    "diagnostics",
    "resolved",
    "resolved_by",
    "resolved_on",
    "muted",
    "ticket_number",
    "timestamp",
    "autoresolve_mins",
    "alert_context",
    "response_actions",
    "device_uid",
    "hostname",
    "site_uid",
    "site_name",
    "creates_ticket",
    "sends_emails",
]


def context_column_name(key: str) -> str:
    """'diskName' -> 'alert_context_disk_name'; '@class' -> 'alert_context_class'."""
    snake = re.sub(r"(?<![A-Z])(?=[A-Z])", "_", key.lstrip("@"))
    snake = re.sub(r"_+", "_", snake).strip("_").lower()
    return f"alert_context_{snake}"


def context_schema(keys: Sequence[str]) -> StructType:
    """Context values are read as text (numbers as written, objects as JSON);
    ``lastTriggered`` is read as an integer (epoch milliseconds)."""
    return StructType(
        [StructField(k, LongType() if k == "lastTriggered" else StringType()) for k in keys]
    )


def _ctx_struct(ctx: Column, keys: Sequence[str] = CONTEXT_KEYS) -> Column:
    return json_object(ctx, context_schema(keys))


def _number(text: Column) -> Column:
    """Plain decimal text as a number; anything else, such as 'nan' or '5f', gives NULL."""
    return F.when(text.rlike(r"^[-+]?\d+(\.\d+)?([eE][-+]?\d+)?\z"), text.try_cast("double"))


PARSED = "_ctx"
SAMPLES = "_samples"


def with_parsed_context(df: DataFrame, ctx: str = "alert_context") -> DataFrame:
    """Parse each row's context: ``_ctx`` (the known keys) and ``_samples`` (a map).

    Every facet below reads these two columns, so the JSON text is parsed no
    more often however many facets are derived from it.
    """
    return df.withColumns({PARSED: _ctx_struct(F.col(ctx)), SAMPLES: _samples_map(F.col(ctx))})


def normalize_alerts(raw: DataFrame, feed: str | None = None) -> DataFrame:
    """Flatten alerts of one feed ('open' or 'resolved'), or both when ``feed`` is None."""
    rows = raw if feed is None else raw.where(F.col("feed") == F.lit(feed))
    src = F.col("alertSourceInfo")
    mon = F.col("alertMonitorInfo")
    return rows.select(
        F.col("alertUid").alias("alert_uid"),
        "feed",
        "page_no",
        "page_pos",
        "priority",
        "diagnostics",
        "resolved",
        F.col("resolvedBy").alias("resolved_by"),
        epoch_millis_to_ts("resolvedOn").alias("resolved_on"),
        "muted",
        F.col("ticketNumber").alias("ticket_number"),
        epoch_millis_to_ts("timestamp").alias("timestamp"),
        F.col("autoresolveMins").alias("autoresolve_mins"),
        F.col("alertContext").alias("alert_context"),
        F.col("responseActions").alias("response_actions"),
        src["deviceUid"].alias("device_uid"),
        F.upper(src["deviceName"]).alias("hostname"),
        src["siteUid"].alias("site_uid"),
        src["siteName"].alias("site_name"),
        mon["createsTicket"].alias("creates_ticket"),
        mon["sendsEmails"].alias("sends_emails"),
    )


def resolved_alert_lookback(
    resolved: DataFrame, as_of: dt.datetime, monitor_history_age: int = 7
) -> DataFrame:
    """Keep the recent pages of the resolved feed.

    The first page is always kept. Among later pages (ascending ``page_no``),
    the first whose newest timestamp is before ``as_of - (age - 2) days`` is
    dropped together with every page after it. Kept pages are kept whole.

    Page maxima come from one partial aggregation; the cut-off page is a scalar
    subquery, so no page list passes through the driver.
    """
    cutoff = F.timestamp_add("DAY", F.lit(-(monitor_history_age - 2)), as_of_literal(as_of))
    numbered = resolved.where(F.col("page_no").isNotNull())
    pages = numbered.groupBy("page_no").agg(F.max("timestamp").alias("_newest"))
    # Both subqueries use both columns, so that Spark aggregates the pages only once.
    first_page = pages.select(F.min(F.struct("page_no", "_newest"))["page_no"]).scalar()
    stale = pages.where((F.col("page_no") > first_page) & (F.col("_newest") < cutoff))
    stop_page = stale.select(F.min("page_no")).scalar()
    return resolved.where(
        F.col("page_no").isNotNull() & (stop_page.isNull() | (F.col("page_no") < stop_page))
    )


def response_actions_json(actions: Column) -> Column:
    """The action list as JSON text (nulls written); a missing list gives one default action."""
    return F.coalesce(
        F.to_json(actions, {"ignoreNullFields": "false"}), F.lit(DEFAULT_RESPONSE_ACTIONS)
    )


def alert_defaults(alerts: DataFrame) -> DataFrame:
    """Unknown resolver label and zero auto-resolve minutes for missing values."""
    return alerts.select(
        *ALERT_KEY,
        F.coalesce(F.col("resolved_by"), F.lit(UNKNOWN_RESOLVER)).alias("resolved_by"),
        F.coalesce(F.col("autoresolve_mins"), F.lit(0).cast("bigint")).alias("autoresolve_mins"),
        "timestamp",
        "resolved_on",
    )


def flatten_context_columns(p: Column, keys: Sequence[str] = CONTEXT_KEYS) -> list[Column]:
    """One column per context key of the parsed context ``p``; ``@class`` also gives
    ``alert_class``; ``lastTriggered`` becomes a UTC timestamp."""
    cols = []
    if "@class" in keys:
        cols.append(p["@class"].alias("alert_class"))
    for key in keys:
        value = p[key]
        if key == "lastTriggered":
            value = epoch_millis_to_ts(value)
        cols.append(value.alias(context_column_name(key)))
    return cols


def flatten_alert_context(alerts: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Spread the context into columns and drop it.

    ``keys`` defaults to the known context keys; pass ``discover_context_keys``'s
    result to follow the data instead. ``lastTriggered`` is epoch ms.
    """
    keys = list(keys or CONTEXT_KEYS)
    rest = [c for c in alerts.columns if c != "alert_context"]
    parsed = alerts.withColumn(PARSED, _ctx_struct(F.col("alert_context"), keys))
    return parsed.select(*rest, *flatten_context_columns(F.col(PARSED), keys))


def discover_context_keys(alerts: DataFrame) -> list[str]:
    """Distinct context keys present in the data, sorted (a small metadata scan)."""
    keys = alerts.select(
        F.explode(F.map_keys(F.from_json("alert_context", MapType(StringType(), StringType()))))
        .alias("k")
    ).distinct()
    return sorted(r.k for r in keys.collect())


def _samples_map(ctx: Column) -> Column:
    """The context's samples by name; NULL unless ``samples`` is itself an object."""
    samples = StructField("samples", MapType(StringType(), StringType()))
    return json_object(ctx, StructType([samples]))["samples"]


def summary_columns(ctx: Column) -> dict[str, Column]:
    """Per-class summary of a context text column (parses it; see ``summary_from``)."""
    return summary_from(_ctx_struct(ctx), _samples_map(ctx))


def summary_from(p: Column, s: Column) -> dict[str, Column]:
    """Per-class summary of the parsed context ``p`` and its samples map ``s``;
    columns of other classes are NULL."""
    cls = p["@class"]
    total = _number(p["totalVolume"])
    free = _number(p["freeSpace"])
    is_disk = cls == DISK_CTX
    is_res = cls == RESOURCE_CTX
    is_svc = cls == SERVICE_CTX
    return {
        "alert_class": cls,
        "samples_json": F.when((cls == SCRIPT_CTX) & s.isNotNull(), p["samples"]),
        "disk_drive": F.when(is_disk, extract_group(p["diskName"], r"([A-Z])")),
        "disk_total": F.when(is_disk, p["totalVolume"]),
        "disk_free": F.when(is_disk, p["freeSpace"]),
        "disk_percent_remaining": F.when(
            is_disk & (total != 0), F.round(free / total * F.lit(100.0), 2)
        ),
        "resource_percentage": F.when(is_res, p["percentage"]),
        "resource_type": F.when(is_res, p["type"]),
        "offline_status": F.when(cls == OFFLINE_CTX, F.lit("OFFLINE")),
        "service_name": F.when(is_svc, p["serviceName"]),
        "service_status": F.when(is_svc, p["status"]),
    }


def _stopped_service_label(service_name: Column) -> Column:
    """'Print Spooler Service' -> 'Printspooler Stopped'."""
    squeezed = F.replace(
        F.replace(F.lower(service_name), F.lit("service"), F.lit("")), F.lit(" "), F.lit("")
    )
    capitalised = F.concat(F.upper(F.substring(squeezed, 1, 1)), F.substring(squeezed, 2, 1 << 30))
    return F.concat(capitalised, F.lit(" Stopped"))


def alert_label(ctx: Column) -> Column:
    """The label of a context text column (parses it; see ``label_from``)."""
    return label_from(_ctx_struct(ctx), _samples_map(ctx), ctx)


def label_from(p: Column, s: Column, ctx: Column) -> Column:
    """The first of eleven ordered rules that matches; NULL when none does.

    ``p`` is the parsed context, ``s`` its samples map and ``ctx`` the raw text
    (two rules look for words anywhere in it).
    """
    cls = p["@class"]

    def sample(key: str) -> Column:
        return F.try_element_at(s, F.lit(key))

    rules = [
        (cls == OFFLINE_CTX, F.lit("Offline Alert")),
        ((cls == DISK_CTX) & p["diskName"].rlike("[A-Z]"), F.lit("Disk Usage High")),
        ((cls == RESOURCE_CTX) & p["percentage"].isNotNull(), F.lit("CPU High")),
        (ctx.rlike(P.WORD_SOPHOS), F.lit("Sophos Automation Failed")),
        (
            (cls == SERVICE_CTX) & (F.lower(p["status"]) == "stopped"),
            _stopped_service_label(p["serviceName"]),
        ),
        (sample("Status") == BACKUP_FAILED_STATUS, F.lit("Backup Failed")),
        (
            (sample("STATUS") == FIREWALL_ZONE_STATUS)
            | sample("alert").rlike(P.FIREWALL_PROFILE),
            F.lit("Windows Firewall Disabled"),
        ),
        (sample("status").rlike("(?d)" + P.WEBREMOTE), F.lit("DattoRMM WebRemote Error")),
        (
            ctx.rlike(P.WORD_RMM)
            | (sample("Status") == ATERA_STATUS)
            | sample("Alert").isin(COMPETITOR_ALERTS),
            F.lit("Competitor RMM Found"),
        ),
        (F.lower(sample("alert")).contains("opendns"), F.lit("OpenDNS Automation Failed")),
        (F.lower(sample("status")).contains("wsus"), F.lit("WSUS Misconfigured")),
    ]
    label = F.when(F.coalesce(rules[0][0], F.lit(False)), rules[0][1])
    for cond, value in rules[1:]:
        label = label.when(F.coalesce(cond, F.lit(False)), value)
    return label


def status_text(ctx: Column) -> Column:
    """A script alert's samples as readable text: quoted words joined by ' - '.

    Pieces equal to 'status' or 'alert' (exactly) are dropped; the rest are
    lower-cased and trimmed. Non-script alerts, or samples that are not an
    object, give NULL.
    """
    return status_text_from(_ctx_struct(ctx), _samples_map(ctx))


def status_text_from(p: Column, s: Column) -> Column:
    """Status text of the parsed context and its samples map (see ``status_text``)."""
    samples = p["samples"]
    pieces = F.regexp_extract_all(samples, F.lit(P.QUOTED_WORDS), 1)
    kept = F.filter(pieces, lambda x: ~x.isin("status", "alert"))
    cleaned = F.transform(kept, lambda x: trim_whitespace(F.lower(x)))
    return F.when((p["@class"] == SCRIPT_CTX) & s.isNotNull(), F.array_join(cleaned, " - "))


def truncate_diagnostics(diag: Column, width: int = 500) -> Column:
    """CR and LF each become a space; the first ``width`` characters are kept; '' gives NULL."""
    flat = F.translate(diag, "\r\n", "  ")
    return F.when(diag.isNotNull() & (diag != ""), F.substring(flat, 1, width))


def expand_alert_info(raw: DataFrame) -> DataFrame:
    """Source fields as given and the e-mail / ticket flags of the monitor."""
    src = F.col("alertSourceInfo")
    mon = F.col("alertMonitorInfo")
    return raw.select(
        F.col("alertUid").alias("alert_uid"),
        "feed",
        "page_no",
        "page_pos",
        src["deviceUid"].alias("deviceUid"),
        src["deviceName"].alias("deviceName"),
        src["siteUid"].alias("siteUid"),
        src["siteName"].alias("siteName"),
        mon["sendsEmails"].alias("SendsEmails"),
        mon["createsTicket"].alias("CreatesTicket"),
    )


def combine_alert_facets(alerts: DataFrame) -> DataFrame:
    """All per-alert facets side by side, one row per normalized alert row.

    Every facet is a function of the same row, so the combination is a single
    projection over one parse of the context, instead of joins on the alert uid.
    """
    parsed = with_parsed_context(alerts)
    p, s, ctx = F.col(PARSED), F.col(SAMPLES), F.col("alert_context")
    skip = ("alert_context", "response_actions", "diagnostics", "resolved_by", "autoresolve_mins")
    facets = [F.col(c) for c in NORMALIZED_COLUMNS if c not in skip]
    facets += [
        F.coalesce(F.col("resolved_by"), F.lit(UNKNOWN_RESOLVER)).alias("resolved_by"),
        F.coalesce(F.col("autoresolve_mins"), F.lit(0).cast("bigint")).alias("autoresolve_mins"),
        response_actions_json(F.col("response_actions")).alias("response_actions_json"),
        truncate_diagnostics(F.col("diagnostics")).alias("diagnostics"),
    ]
    facets += [p[k].alias(context_column_name(k)) for k in CONTEXT_KEYS if k != "lastTriggered"]
    # Whole seconds, cut on the epoch value so the result stays zone-less.
    whole_seconds = F.floor(p["lastTriggered"] / F.lit(1000)).cast("long") * F.lit(1000)
    facets.append(epoch_millis_to_ts(whole_seconds).alias("alert_context_last_triggered"))
    facets += [v.alias(k) for k, v in summary_from(p, s).items()]
    facets += [
        label_from(p, s, ctx).alias("alert_label"),
        status_text_from(p, s).alias("status_text"),
    ]
    return parsed.select(*facets)


def classify_alerts(alerts: DataFrame, ctx: str = "alert_context") -> DataFrame:
    """Add ``alert_class`` and ``alert_label`` from one parse of the context."""
    parsed = with_parsed_context(alerts, ctx)
    return parsed.withColumns(
        {
            "alert_class": F.col(PARSED)["@class"],
            "alert_label": label_from(F.col(PARSED), F.col(SAMPLES), F.col(ctx)),
        }
    ).drop(PARSED, SAMPLES)


def stage_alerts(raw: DataFrame, as_of: dt.datetime, monitor_history_age: int = 7) -> DataFrame:
    """Open alerts plus the look-back window of resolved alerts, combined and cleaned.

    'nan' cells become NULL after the facets are derived.
    """
    open_rows = normalize_alerts(raw, "open")
    resolved = resolved_alert_lookback(normalize_alerts(raw, "resolved"), as_of, monitor_history_age)
    both = open_rows.unionByName(resolved, allowMissingColumns=True)
    return null_sentinels(combine_alert_facets(both), ALERT_NULL_SENTINELS)
