"""Reports over the staged tables and marts.

Aggregations are written so Spark can combine map-side before the shuffle: a
client holding a tenth of all devices, or a day holding a third of all patch
rows, reaches the reducer as one partial row per map task. Distinct counts are
two-level (group by the pair first), and the exact median is computed from a
parallel global numbering rather than by gathering a day's values in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.expressions import iso_date
from fleetlens.operators.distributed import broadcast_if_small, join_splitting_hot_keys, number_rows
from fleetlens.operators.timeline import episodes
from fleetlens.session import ensure_checkpoint_dir


def eol_devices_by_client(device_mart: DataFrame) -> DataFrame:
    """Per client: distinct devices and distinct devices with an end-of-life row."""
    per_device = device_mart.groupBy(
        F.col("Client").alias("client"), F.col("UID").alias("uid")
    ).agg(F.max(F.col("`Is EOL`").cast("int")).alias("eol"))
    per_client = per_device.groupBy("client").agg(
        F.count("uid").alias("devices"),
        F.sum(F.when(F.col("eol") == 1, F.col("uid").isNotNull().cast("long")).otherwise(0)).alias(
            "eol_devices"
        ),
    )
    return per_client.select(
        "client",
        F.col("devices").cast("long").alias("devices"),
        F.col("eol_devices").cast("long").alias("eol_devices"),
        F.try_divide(F.col("eol_devices").cast("double"), F.col("devices").cast("double")).alias(
            "eol_share"
        ),
    )


def patch_compliance_by_client(devices: DataFrame) -> DataFrame:
    """Per client: device rows, mean patch percentage and counts of stale devices."""
    return devices.groupBy(F.col("site_name").alias("client")).agg(
        F.count(F.lit(1)).alias("device_rows"),
        F.avg("patch_status_percentage").alias("avg_patch_status_percentage"),
        F.sum("no_audit_last_30_days").cast("long").alias("no_audit_rows"),
        F.sum("offline_last_30_days").cast("long").alias("offline_rows"),
        F.sum("no_reboot_last_30_days").cast("long").alias("no_reboot_rows"),
    )


def stale_devices(devices: DataFrame) -> DataFrame:
    """Devices not audited, not seen or not rebooted in the last 30 days."""
    stale = (
        (F.col("no_audit_last_30_days") == 1)
        | (F.col("offline_last_30_days") == 1)
        | (F.col("no_reboot_last_30_days") == 1)
    )
    return devices.where(stale).select(
        "id",
        "uid",
        "hostname",
        "site_name",
        "no_audit_last_30_days",
        "offline_last_30_days",
        "no_reboot_last_30_days",
        "last_audit_date",
        "adjusted_last_seen",
        "last_reboot",
    )


FAILED_INSTALL_COLUMNS = [
    "id",
    "date",
    "device_uid",
    "device_hostname",
    "site_name",
    "patch_activity_patch_title",
    "patch_activity_kb_id",
    "patch_activity_hresult",
    "patch_activity_message_text",
    "patch_activity_success",
]


def failed_patch_installs(patch_rows: DataFrame) -> DataFrame:
    """Every failed patch attempt with device, client, patch and error details."""
    failed = patch_rows.where(F.col("patch_activity_success") == F.lit(False))
    return failed.select(*FAILED_INSTALL_COLUMNS[:-1])


def patch_failures_by_kb(patch_rows: DataFrame) -> DataFrame:
    """Per knowledge-base number and error code: attempts, failures, failing devices."""
    failed = F.col("patch_activity_success") == F.lit(False)
    per_device = patch_rows.groupBy(
        "patch_activity_kb_id", "patch_activity_hresult", "device_uid"
    ).agg(
        F.count("patch_activity_success").alias("attempts"),
        F.count(F.when(failed, F.lit(1))).alias("failures"),
    )
    return per_device.groupBy("patch_activity_kb_id", "patch_activity_hresult").agg(
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("failures").cast("long").alias("failures"),
        F.count(F.when((F.col("failures") > 0) & F.col("device_uid").isNotNull(), F.lit(1)))
        .cast("long")
        .alias("failed_devices"),
    )


def exact_median_by(df: DataFrame, group: str, value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values when even).

    Values are numbered 1..n in (group, value) order by the parallel numbering;
    each group's first number gives every value its rank inside the group, and
    only the one or two middle ranks are kept. No group is gathered in one task.
    """
    values = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, value)
    numbered = number_rows(values, [(group, False, False), (value, False, False)], name="_n")
    bounds = numbered.groupBy(group).agg(
        F.min("_n").alias("_lo"), F.count(F.lit(1)).alias("_cnt")
    )
    ranked = numbered.join(broadcast_if_small(bounds), group).withColumn(
        "_rank", F.col("_n") - F.col("_lo") + 1
    )
    mid_lo = F.floor((F.col("_cnt") + 1) / 2)
    mid_hi = F.floor(F.col("_cnt") / 2) + 1
    middle = ranked.where((F.col("_rank") == mid_lo) | (F.col("_rank") == mid_hi))
    return middle.groupBy(group).agg(F.avg(value).alias(name))


def patch_outcomes_by_day(patch_rows: DataFrame) -> DataFrame:
    """Per UTC day: patch rows, successes, failures and the median install minutes."""
    ensure_checkpoint_dir(patch_rows.sparkSession)
    dated = (
        patch_rows.where(F.col("date").isNotNull())
        .select(F.to_date("date").alias("day"), "install_minutes", "patch_activity_success")
        # The counts and the median both read these three narrow columns; a
        # reliable checkpoint computes the expensive input (scan, de-duplication,
        # JSON parse) once instead of once per pass.
        .checkpoint(eager=True)
    )
    counts = dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("patch_rows"),
        F.count(F.when(F.col("patch_activity_success") == F.lit(True), F.lit(1))).alias("successes"),
        F.count(F.when(F.col("patch_activity_success") == F.lit(False), F.lit(1))).alias("failures"),
    )
    medians = exact_median_by(dated, "day", "install_minutes", "median_install_minutes")
    return counts.join(medians, "day", "left").select(
        "day",
        F.col("patch_rows").cast("long"),
        F.col("successes").cast("long"),
        F.col("failures").cast("long"),
        "median_install_minutes",
    )


def alert_labels_by_client(labelled: DataFrame) -> DataFrame:
    """Distinct alerts per client and label."""
    pairs = labelled.select("client", "alert_label", "alert_uid").distinct()
    return pairs.groupBy("client", "alert_label").agg(F.count(F.lit(1)).cast("long").alias("alerts"))


def os_release_summary(device_mart: DataFrame) -> DataFrame:
    """Per OS family, release token and edition: distinct devices and those past end of life."""
    keys = ["OS Type", "OS Release Info", "OS Release Edition"]
    per_device = device_mart.groupBy(*[F.col(f"`{k}`") for k in keys], F.col("UID")).agg(
        F.max(F.col("`Is EOL`").cast("int")).alias("eol")
    )
    summary = per_device.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.count("UID").alias("devices"),
        F.count(F.when(F.col("eol") == 1, F.col("UID"))).alias("eol_devices"),
    )
    return summary.select(
        F.col("`OS Type`").alias("os_type"),
        F.col("`OS Release Info`").alias("release_info"),
        F.col("`OS Release Edition`").alias("os_release_edition"),
        F.col("devices").cast("long"),
        F.col("eol_devices").cast("long"),
    )


def site_device_reconciliation(sites: DataFrame, devices: DataFrame) -> DataFrame:
    """Per site: the device count the site record reports against the device rows landed.

    ``listed_devices`` counts distinct device uids staged under the site's uid;
    ``difference`` is reported minus listed. Sites without devices show 0.
    """
    per_site = devices.groupBy(F.col("site_uid").alias("uid")).agg(
        F.count(F.lit(1)).alias("device_rows"),
        F.countDistinct("uid").alias("listed_devices"),
    )
    joined = sites.select("uid", "name", "num_of_total_devices").join(per_site, "uid", "left")
    return joined.select(
        F.col("uid").alias("site_uid"),
        F.col("name").alias("site_name"),
        F.col("num_of_total_devices").alias("reported_devices"),
        F.coalesce(F.col("device_rows"), F.lit(0)).cast("long").alias("device_rows"),
        F.coalesce(F.col("listed_devices"), F.lit(0)).cast("long").alias("listed_devices"),
        (F.col("num_of_total_devices") - F.coalesce(F.col("listed_devices"), F.lit(0))).alias(
            "difference"
        ),
    )


def alerts_by_day(alerts: DataFrame) -> DataFrame:
    """Per UTC day of the alert time, feed and priority: distinct alerts and muted ones."""
    dated = alerts.where(F.col("timestamp").isNotNull()).select(
        F.to_date("timestamp").alias("day"), "feed", "priority", "alert_uid", "muted"
    )
    per_alert = dated.groupBy("day", "feed", "priority", "alert_uid").agg(
        F.max(F.col("muted").cast("int")).alias("muted")
    )
    return per_alert.groupBy("day", "feed", "priority").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(F.col("muted") == 1, F.lit(1))).alias("muted_alerts"),
    )


def asset_device_reconciliation(assets: DataFrame, devices: DataFrame) -> DataFrame:
    """Per client and device name: asset rows, managed devices and the latest warranty end.

    Names are compared in upper case, everything else exactly; NULL is a value like any
    other, so nothing of either side is lost. Both sides are stacked and grouped once, which
    needs no join on keys that may be NULL or shared by many rows.
    """
    expires = F.col("Expires")
    us_date = F.when(expires.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.try_to_date(expires, "MM/dd/yyyy"))
    owned = assets.groupBy(
        F.col("AssignedTo").alias("client"), F.upper("DeviceName").alias("device_name")
    ).agg(
        F.count(F.lit(1)).alias("assets"),
        F.lit(0).cast("long").alias("devices"),
        F.max(F.coalesce(iso_date(expires), us_date)).alias("warranty_end"),
    )
    managed = (
        devices.groupBy(F.col("site_name").alias("client"), F.upper("hostname").alias("device_name"), "uid")
        .agg(F.lit(0).cast("long").alias("assets"))
        .select("client", "device_name", "assets", F.col("uid").isNotNull().cast("long").alias("devices"))
    )
    return (
        owned.unionByName(managed, allowMissingColumns=True)
        .groupBy("client", "device_name")
        .agg(
            F.sum("assets").alias("assets"),
            F.sum("devices").alias("devices"),
            F.max("warranty_end").alias("warranty_end"),
        )
    )


PROFILE_DEVICE_COLUMNS = [
    "uid",
    "hostname",
    "site_name",
    "operating_system",
    "patch_status_percentage",
    "no_audit_last_30_days",
    "offline_last_30_days",
    "no_reboot_last_30_days",
]


def device_health_profile(
    devices: DataFrame, device_mart: DataFrame, alerts: DataFrame, patch_rows: DataFrame
) -> DataFrame:
    """Each distinct device row with its end-of-life state, alerts and patch history.

    An alert is open if it was never seen in the resolved feed, on whatever device. The
    histories are reduced to one row per device each, stacked and folded in one grouping;
    a busy device reaches it as one partial row per task.
    """
    end_of_life = device_mart.groupBy(F.col("UID").alias("uid")).agg(F.max("Is EOL").alias("is_eol"))
    seen = alerts.groupBy("alert_uid", F.col("device_uid").alias("uid")).agg(
        F.max("timestamp").alias("last_alert"), F.max(F.col("feed") == "resolved").alias("_resolved")
    )
    known = F.col("alert_uid").isNotNull()
    resolved = F.coalesce(F.max("_resolved").over(Window.partitionBy("alert_uid")), F.lit(False))
    alert_facts = seen.select(
        "uid",
        "last_alert",
        known.cast("long").alias("alerts"),
        (known & ~resolved).cast("long").alias("open_alerts"),
    )
    success = F.col("patch_activity_success")
    patch_facts = (
        patch_rows.where(success.isNotNull())
        .groupBy(F.col("device_uid").alias("uid"))
        .agg(
            F.count(F.lit(1)).alias("patch_attempts"),
            F.count_if(~success).alias("patch_failures"),
            F.max(F.when(success, F.col("date"))).alias("last_patch_success"),
        )
    )
    counts = ["alerts", "open_alerts", "patch_attempts", "patch_failures"]
    latest = ["is_eol", "last_alert", "last_patch_success"]
    facts = (
        end_of_life.unionByName(alert_facts, allowMissingColumns=True)
        .unionByName(patch_facts, allowMissingColumns=True)
        .where("uid IS NOT NULL")
        .groupBy("uid")
        .agg(*[F.sum(c).alias(c) for c in counts], *[F.max(c).alias(c) for c in latest])
    )
    rows = devices.select(*PROFILE_DEVICE_COLUMNS).distinct().withColumnRenamed("site_name", "client")
    return rows.join(facts, "uid", "left").select(
        *rows.columns,
        F.coalesce("is_eol", F.lit(False)).alias("is_eol"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts[:2]],
        "last_alert",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts[2:]],
        "last_patch_success",
    )


def patch_failure_streaks(patch_rows: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Devices whose newest patch attempts all failed: how many, since when, and why last.

    A first grouping finds each device's last success; the failures after it make the
    streak. Devices with more than ``hot_rows`` failures are joined apart from the others.
    """
    success = F.col("patch_activity_success")
    attempts = patch_rows.where(
        F.col("device_uid").isNotNull() & F.col("date").isNotNull() & success.isNotNull()
    ).withColumn("_at", F.struct("date", "id"))
    successes = attempts.where(success).groupBy(F.col("device_uid").alias("_device")).agg(F.max("_at").alias("_last"))
    failures = join_splitting_hot_keys(
        attempts.where(~success), successes, "device_uid", "_device", how="left", hot_rows=hot_rows
    )
    return (
        failures.where(F.col("_last").isNull() | (F.col("_at") > F.col("_last")))
        .groupBy("device_uid")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min("date").alias("first_failure"),
            F.max("date").alias("last_failure"),
            F.max("_last.date").alias("last_success"),
            F.max_by("patch_activity_hresult", "_at").alias("last_hresult"),
        )
    )


COMPLIANCE_COLUMNS = ["client", "os_name", "os_release_edition"]


def compliance_by_level(devices: DataFrame) -> DataFrame:
    """Patch and staleness compliance for every combination of client, OS and edition, or none.

    Devices are first reduced to one row per level, group and uid, so that distinct counts
    add up exactly and the whole fleet is never gathered in one task.
    """
    levels = [[c for i, c in enumerate(COMPLIANCE_COLUMNS) if bits >> i & 1] for bits in range(8)]
    flags = ["no_audit_last_30_days", "offline_last_30_days", "no_reboot_last_30_days"]
    facts = devices.select(
        F.col("site_name").alias("client"),
        *COMPLIANCE_COLUMNS[1:],
        "uid",
        (F.coalesce("patches_approved_pending", F.lit(0)) > 0).alias("pending"),
        (F.greatest(*flags) == 1).alias("stale"),
        F.col("patch_status_percentage").cast("decimal(20,2)").alias("percentage"),
    )
    used = F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in COMPLIANCE_COLUMNS])
    per_device = facts.groupingSets([[*level, "uid"] for level in levels], *COMPLIANCE_COLUMNS, "uid").agg(
        F.array_join(used, "+").alias("level"),
        F.max("pending").alias("pending"),
        F.max("stale").alias("stale"),
        F.sum("percentage").alias("total"),
        F.count("percentage").alias("known"),
    )
    known = F.col("uid").isNotNull()
    return (
        per_device.groupBy("level", *COMPLIANCE_COLUMNS)
        .agg(
            F.count("uid").alias("devices"),
            F.count_if(known & F.col("pending")).alias("pending_devices"),
            F.count_if(known & F.col("stale")).alias("stale_devices"),
            F.try_divide(F.sum("total").cast("double"), F.sum("known")).alias("avg_patch_status_percentage"),
        )
        .withColumn("level", F.when(F.col("level") == "", "fleet").otherwise(F.col("level")))
    )


def orphaned_records(references: dict[str, tuple[DataFrame, str, str]], targets: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Values that refer to a row that is not listed, with how many records hold them.

    ``references`` maps a name to its table, the referring field and the field that tells
    records apart; ``targets`` maps the same names to the table and field referred to.
    Records are counted before the listed keys are taken away, so a value that very many
    records share crosses the join as one row.
    """
    held = [
        table.select(
            F.lit(name).alias("reference"),
            F.col(field).cast("string").alias("missing_key"),
            F.col(record).cast("string").alias("_record"),
        )
        for name, (table, field, record) in references.items()
    ]
    listed = [
        table.select(F.lit(name).alias("reference"), F.col(field).cast("string").alias("missing_key"))
        for name, (table, field) in targets.items()
    ]
    counted = (
        reduce(DataFrame.unionByName, held)
        .where("missing_key IS NOT NULL")
        .distinct()
        .groupBy("reference", "missing_key")
        .agg(F.count("_record").alias("records"))
    )
    return counted.join(reduce(DataFrame.unionByName, listed), ["reference", "missing_key"], "left_anti")


def alert_episodes(alerts: DataFrame, max_gap: dt.timedelta) -> DataFrame:
    """Episodes of alerts of one label on one device: start, end, alerts and those still open.

    An alert within ``max_gap`` of the one before it continues its episode. Alerts without a
    device or time are left out; those without a label form series of their own. An alert is
    open if it was never seen in the resolved feed.
    """
    resolved = F.max(F.col("feed") == "resolved").over(Window.partitionBy("alert_uid"))
    series = ["device_uid", "alert_label"]
    events = (
        alerts.select("alert_uid", *series, "timestamp", resolved.alias("_resolved"))
        .where("device_uid IS NOT NULL")
    )
    placed = episodes(events, series, "timestamp", max_gap)
    per_alert = placed.groupBy(*series, "episode_start", "alert_uid").agg(
        F.max("timestamp").alias("_end"), F.max("_resolved").alias("_resolved")
    )
    return per_alert.groupBy(*series, "episode_start").agg(
        F.max("_end").alias("episode_end"),
        F.count("alert_uid").alias("alerts"),
        F.count_if(F.col("alert_uid").isNotNull() & ~F.col("_resolved")).alias("open_alerts"),
    ).select(*series, "episode_start", "episode_end", "alerts", "open_alerts")


def unreadable_values(table: DataFrame, name: str, record: str, readable: dict[str, Column]) -> DataFrame:
    """One row per row of ``table`` and non-NULL field whose ``readable`` condition fails."""
    checks = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).cast("string").alias("raw_value"),
            (F.col(field).isNotNull() & ~F.coalesce(fine, F.lit(False))).alias("bad"),
        )
        for field, fine in readable.items()
    ]
    return table.select(
        F.lit(name).alias("source_table"), F.col(record).alias("record_id"), F.inline(F.array(*checks))
    ).where("bad").drop("bad")


def patch_failure_causes(failed: DataFrame, support: int = 10, hot_rows: int = 1_000_000) -> DataFrame:
    """Failed patches by the shape of their installer message, with changing parts as '*'.

    A word belongs to the shape if at least ``support`` failures have as many words and that
    same word in that place. Each different message is cut and masked once, however many
    failures share it; messages with more than ``hot_rows`` devices are joined apart from
    the others. Failures without a message, or without words in it, have cause NULL.
    """
    text = F.col("patch_activity_message_text")
    per_device = failed.groupBy(text.alias("_text"), "device_uid").agg(F.count(F.lit(1)).alias("_failures"))
    words = F.filter(F.split("_text", r"[ \t\n\x0B\f\r]+"), lambda word: word != "")
    messages = per_device.groupBy("_text").agg(F.sum("_failures").alias("_n")).withColumn("_words", words)
    placed = messages.select("_text", "_n", F.size("_words").alias("_size"), F.posexplode("_words").alias("_at", "_word"))
    place = ["_size", "_at", "_word"]
    common = placed.groupBy(*place).agg(F.sum("_n").alias("_n")).where(F.col("_n") >= support).select(*place, F.lit(True).alias("_common"))
    shapes = (
        placed.join(common, place, "left")
        .withColumn("_shown", F.when(F.col("_common"), F.col("_word")).otherwise("*"))
        .groupBy(F.col("_text").alias("_message"))
        .agg(F.array_sort(F.collect_list(F.struct("_at", "_shown"))).alias("_shape"))
        .select("_message", F.array_join("_shape._shown", " ").alias("cause"))
    )
    joined = join_splitting_hot_keys(per_device, shapes, "_text", "_message", how="left", hot_rows=hot_rows)
    return joined.groupBy("cause").agg(
        F.sum("_failures").alias("failures"),
        F.count_distinct("_text").alias("messages"),
        F.count_distinct("device_uid").alias("failed_devices"),
    )
