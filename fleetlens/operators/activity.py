"""Activity logs: normalize, select a window, and flatten patch and job details.

The log table is the largest input. Everything here is a per-row projection
over one ``from_json`` parse of ``details``, so the staging jobs are map-only:
the filter runs first (and reaches the Parquet scan), then one pipelined stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions import patterns as P
from fleetlens.functions.expressions import (
    MAX_EPOCH_MS,
    MIN_EPOCH_MS,
    blank_to_null,
    epoch_millis_to_ts,
    epoch_seconds_to_ts,
    extract_group,
    instant_literal,
    json_object,
)

NORMALIZED_COLUMNS = [
    "id",
    "entity",
    "category",
    "action",
    "date",
    "site_id",
    "site_name",
    "device_id",
    "hostname",
    "user",
    "details",
    "has_std_out",
    "has_std_err",
]

# Detail keys read as plain columns, in output order: (json key, column name).
DETAIL_FIELDS = [
    ("device.hostname", "device_hostname"),
    ("device.uid", "device_uid"),
    ("event.action", "event_action"),
    ("event.category", "event_category"),
    ("patch_activity.action", "patch_activity_action"),
    ("patch_activity.from_cache", "patch_activity_from_cache"),
    ("patch_activity.patch_install_end", "patch_activity_patch_install_end"),
    ("patch_activity.patch_install_start", "patch_activity_patch_install_start"),
    ("patch_activity.patch_uid", "patch_activity_patch_uid"),
    ("patch_activity.policy_uid", "patch_activity_policy_uid"),
    ("patch_activity.run_date", "patch_activity_run_date"),
    ("patch_activity.success", "patch_activity_success"),
    ("patch_update.end_date", "patch_update_end_date"),
    ("patch_update.id", "patch_update_id"),
    ("patch_update.start_date", "patch_update_start_date"),
    ("patch_update.title", "patch_update_title"),
    ("patch_update.uid", "patch_update_uid"),
    ("uid", "uid"),
    ("source.forwarded_ip", "source_forwarded_ip"),
]

# Detail keys holding epoch milliseconds.
EPOCH_DETAIL_KEYS = {
    "patch_activity.patch_install_end",
    "patch_activity.patch_install_start",
    "patch_activity.run_date",
    "patch_update.end_date",
    "patch_update.start_date",
}

# Trailing windows of the two staging presets, in days.
PRESETS = {"patch": (["patch"], 3), "job": (["job"], 45)}


def normalize_activity_logs(raw: DataFrame) -> DataFrame:
    """Flatten raw log records: site fields, cased entity/hostname, UTC dates."""
    return raw.select(
        F.col("id"),
        F.lower(blank_to_null("entity")).alias("entity"),
        F.col("category"),
        F.col("action"),
        epoch_seconds_to_ts("date").alias("date"),
        F.col("site")["id"].alias("site_id"),
        F.col("site")["name"].alias("site_name"),
        F.col("deviceId").alias("device_id"),
        F.upper(blank_to_null("hostname")).alias("hostname"),
        F.col("user"),
        F.col("details"),
        F.col("hasStdOut").alias("has_std_out"),
        F.col("hasStdErr").alias("has_std_err"),
    )


def filter_activity_logs(
    logs: DataFrame,
    from_dt: dt.datetime | None = None,
    until_dt: dt.datetime | None = None,
    entities: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    actions: Sequence[str] | None = None,
    site_ids: Sequence[int] | None = None,
    user_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Keep rows with ``from_dt <= date < until_dt`` whose fields are in every non-empty list.

    NULL bounds and NULL or empty lists do not filter. Matching is exact.
    Works on normalized logs; the predicates are simple comparisons and IN
    lists, so Spark pushes them to the Parquet scan.
    """
    cond = F.lit(True)
    if from_dt is not None:
        cond = cond & (F.col("date") >= instant_literal(from_dt))
    if until_dt is not None:
        cond = cond & (F.col("date") < instant_literal(until_dt))
    for column, values in (
        (F.col("entity"), entities),
        (F.col("category"), categories),
        (F.col("action"), actions),
        (F.col("site_id"), site_ids),
        (F.col("user")["id"], user_ids),
    ):
        if values:
            cond = cond & column.isin(list(values))
    return logs.where(cond)


def preset_window(preset: str, as_of: dt.datetime) -> dict:
    """Filter arguments of a staging preset: 'patch' (3 days) or 'job' (45 days)."""
    categories, days = PRESETS[preset]
    return {
        "categories": categories,
        "from_dt": as_of - dt.timedelta(days=days),
        "until_dt": as_of,
    }


def raw_window_filter(raw: DataFrame, preset: str, as_of: dt.datetime) -> DataFrame:
    """The preset window on raw records (epoch-second ``date``), before normalizing.

    Equal to filtering the normalized rows; comparing the raw double lets the
    Parquet reader skip row groups by their min/max statistics.
    """
    window = preset_window(preset, as_of)
    start = (window["from_dt"] - dt.datetime(1970, 1, 1)).total_seconds()
    end = (window["until_dt"] - dt.datetime(1970, 1, 1)).total_seconds()
    # Rounding to the millisecond can move a date across a bound by < 0.5 ms,
    # so the raw filter keeps a 1 ms margin and the exact filter runs after.
    margin = 0.001
    return raw.where(
        F.col("category").isin(window["categories"])
        & (F.col("date") >= F.lit(start - margin))
        & (F.col("date") < F.lit(end + margin))
    )


def parse_details(details: Column) -> Column:
    """Parse the details JSON once; malformed text and values of another type give NULL."""
    return json_object(details, schemas.LOG_DETAILS, exact_text=True)


def _detail(parsed: Column, key: str) -> Column:
    return parsed[key]


def flatten_details(logs: DataFrame, blank_hostname_to_null: bool = True) -> DataFrame:
    """Detail keys as typed columns; ``entity``/``site_name`` are overwritten from details.

    Keeps every row and drops ``details``. Epoch-ms keys become UTC timestamps.
    ``device_hostname`` is upper-cased; with ``blank_hostname_to_null`` an empty
    one becomes NULL (patch logs) or stays '' (job logs). The raw info and
    result texts stay available as ``_info`` and ``_result`` for the parsers.
    """
    parsed = F.col("_d")
    with_parsed = logs.withColumn("_d", parse_details(F.col("details")))
    host = F.upper(_detail(parsed, "device.hostname"))
    detail_cols = []
    for key, name in DETAIL_FIELDS:
        value = _detail(parsed, key)
        if key == "device.hostname":
            value = blank_to_null(host) if blank_hostname_to_null else host
        elif key in EPOCH_DETAIL_KEYS:
            value = epoch_millis_to_ts(value)
        detail_cols.append(value.alias(name))
    base = [c for c in NORMALIZED_COLUMNS if c != "details"]
    overrides = {
        "entity": _detail(parsed, "entity"),
        "site_name": _detail(parsed, "site.name"),
    }
    outer = [overrides[c].alias(c) if c in overrides else F.col(c) for c in base]
    return with_parsed.select(
        *outer,
        *detail_cols,
        _detail(parsed, "patch_activity.info").alias("_info"),
        _detail(parsed, "patch_activity.result").alias("_result"),
        _detail(parsed, "patch_update.title").alias("_title"),
        _detail(parsed, "patch_activity.patch_install_start").alias("_start_ms"),
        _detail(parsed, "patch_activity.patch_install_end").alias("_end_ms"),
    )


def info_lines(info: Column) -> Column:
    """Split text at every LF, keeping empty pieces; NULL or '' gives an empty array."""
    return F.when(
        info.isNotNull() & (F.length(info) > 0), F.split(info, "\n", -1)
    ).otherwise(F.array().cast("array<string>"))


def parse_result(result: Column, job: bool = False) -> dict[str, Column]:
    """Error code, update source and message of the installer result text."""
    return {
        "patch_activity_hresult": extract_group(result, P.HRESULT_JOB if job else P.HRESULT),
        "patch_activity_update_source": extract_group(result, P.UPDATE_SOURCE),
        "patch_activity_message_text": extract_group(result, P.MESSAGE_TEXT, may_be_empty=True),
    }


def parse_title(title: Column) -> dict[str, Column]:
    """Short patch title (text before the first quote or bracket) and the last (KBnnn)."""
    return {
        "patch_activity_patch_title": extract_group(title, P.PATCH_TITLE),
        "patch_activity_kb_id": extract_group(title, P.KB_ID),
    }


def install_minutes_from_millis(start_ms: Column, end_ms: Column) -> Column:
    """(end - start) ms / 60000, four places, half away from zero, on the exact decimal.

    NULL when either end is missing or outside the representable instants.
    """
    def valid(c: Column) -> Column:
        return (c >= F.lit(MIN_EPOCH_MS)) & (c < F.lit(MAX_EPOCH_MS))

    diff = (end_ms - start_ms).cast("decimal(20,0)")
    minutes = F.round(diff / F.lit(60000).cast("decimal(5,0)"), 4)
    return F.when(valid(start_ms) & valid(end_ms), minutes.cast("double"))


def install_minutes_from_ts(start: Column, end: Column) -> Column:
    """Install minutes from the two UTC timestamps (exact: they hold whole milliseconds)."""
    diff = F.timestamp_diff("MILLISECOND", start, end).cast("decimal(20,0)")
    return F.round(diff / F.lit(60000).cast("decimal(5,0)"), 4).cast("double")


def stage_log_details(logs: DataFrame, job: bool = False) -> DataFrame:
    """Flatten details, then add the info lines, result fields and title fields.

    ``job=True`` applies the job variants: an empty device hostname stays '' and
    the error code may start with any digits but must end at a LF.
    """
    flat = flatten_details(logs, blank_hostname_to_null=not job)
    derived = {"patch_activity_info": info_lines(F.col("_info"))}
    derived.update(parse_result(F.col("_result"), job=job))
    derived.update(parse_title(F.col("_title")))
    return flat.withColumns(derived).drop("_info", "_result", "_title", "_start_ms", "_end_ms")


def flatten_patch_details(logs: DataFrame) -> DataFrame:
    """Only the flattened detail columns (no info/result/title parsing)."""
    return flatten_details(logs).drop("_info", "_result", "_title", "_start_ms", "_end_ms")


def patch_info_lines(logs: DataFrame) -> DataFrame:
    """``id`` and the info text split into lines."""
    info = parse_details(F.col("details"))["patch_activity.info"]
    return logs.select("id", info_lines(info).alias("patch_activity_info"))


def parse_patch_result(logs: DataFrame) -> DataFrame:
    """``id`` and the three installer-result fields."""
    result = parse_details(F.col("details"))["patch_activity.result"]
    return logs.select("id", *[c.alias(n) for n, c in parse_result(result).items()])


def parse_patch_title(logs: DataFrame) -> DataFrame:
    """``id``, short title and knowledge-base number."""
    title = parse_details(F.col("details"))["patch_update.title"]
    return logs.select("id", *[c.alias(n) for n, c in parse_title(title).items()])


def install_minutes(logs: DataFrame) -> DataFrame:
    """Install start, end and duration in minutes for every log row."""
    flat = flatten_details(logs)
    return flat.select(
        "id",
        "patch_activity_patch_install_start",
        "patch_activity_patch_install_end",
        install_minutes_from_millis(F.col("_start_ms"), F.col("_end_ms")).alias(
            "install_minutes"
        ),
    )
