"""Streaming jobs: restart from the checkpoint without loss or duplicates."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import alerts
from fleetlens.streaming.streams import (
    alert_patch_pairs,
    patch_log_rows,
    start_alert_patch_stream,
    start_alert_stream,
    start_patch_log_stream,
)


def _details(i, ok=True):
    # Made-up patch details for the test.
    return json.dumps(
        {
            "device.uid": f"dev-{i % 3}",
            "patch_activity.success": ok,
            "patch_update.title": f"Update {i} (KB{i})",
            "patch_activity.result": "HResult : 0x0\nDone",
        }
    )


def _log(i, category="patch", details=None):
    return (f"{i:05d}", "device", category, "install", 1000.0 + i, None, None, None, None, details, None, None)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.as_struct(schemas.ACTIVITY_LOGS)).coalesce(1).write.parquet(
        f"{folder}/{name}"
    )


def test_patch_stream_resumes_and_writes_each_id_once(spark, scratch):
    source, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    first = [_log(1, details=_details(1)), _log(2, details="{broken"), _log(3, "job"), _log(1, details=_details(1))]
    second = [_log(1, details=_details(1)), _log(4, details=_details(4, False)), _log(5, details=None)]
    _land(spark, source, "part=1", first)
    q = start_patch_log_stream(spark, source, out, ckpt, max_files_per_trigger=1, use_rocksdb=False)
    q.awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == ["00001", "00002"]

    # New files land while the job is stopped; the restart picks up only them.
    _land(spark, source, "part=2", second)
    q = start_patch_log_stream(spark, source, out, ckpt, max_files_per_trigger=1, use_rocksdb=False)
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert sorted(r.id for r in got.collect()) == ["00001", "00002", "00004", "00005"]

    # Same values as the batch staging of the distinct rows.
    batch = patch_log_rows(
        spark.createDataFrame(first + second, schemas.as_struct(schemas.ACTIVITY_LOGS))
    )
    assert sorted(got.collect()) == sorted(batch.select(*got.columns).collect())
    broken = got.where(F.col("id") == "00002").first()
    assert broken.device_uid is None and broken.patch_activity_info == []


def test_alert_stream_matches_batch_labels(spark, scratch):
    # Made-up alert rows.
    rows = [
        ("a1", "open", 1, 0, '{"@class": "online_offline_status_ctx"}'),
        ("a2", "open", 1, 1, '{"@class": "srvc_status_ctx", "serviceName": "DNS Client", "status": "stopped"}'),
        ("a3", "resolved", 1, 0, None),
    ]
    schema = schemas.as_struct(schemas.ALERTS)
    full = [
        {f.name: None for f in schema.fields} | {"alertUid": u, "feed": f, "page_no": p, "page_pos": pos, "alertContext": c}
        for u, f, p, pos, c in rows
    ]
    source, out, ckpt = f"{scratch}/alerts", f"{scratch}/out", f"{scratch}/ckpt"
    spark.createDataFrame(full[:2], schema).write.parquet(f"{source}/b=1")
    start_alert_stream(spark, source, out, ckpt).awaitTermination()
    spark.createDataFrame(full[2:], schema).write.parquet(f"{source}/b=2")
    start_alert_stream(spark, source, out, ckpt).awaitTermination()
    got = sorted((r.alert_uid, r.alert_label) for r in spark.read.parquet(out).collect())
    df = spark.createDataFrame(full, schema)
    want = sorted(
        (r.alertUid, r.label)
        for r in df.select("alertUid", alerts.alert_label(F.col("alertContext")).alias("label")).collect()
    )
    assert got == want == [("a1", "Offline Alert"), ("a2", "Dnsclient Stopped"), ("a3", None)]


def test_alerts_find_patches_across_restarts(spark, scratch):
    hour = 3600.0

    def alert(n, device, hours):
        source = {"deviceUid": device, "deviceName": None, "siteUid": None, "siteName": None}
        row = dict.fromkeys(schemas.as_struct(schemas.ALERTS).fieldNames())
        row |= {"alertUid": f"a{n}", "feed": "open", "page_no": 1, "page_pos": n, "alertSourceInfo": source}
        return row | {"timestamp": None if hours is None else int(hours * hour * 1000)}

    def patch(n, hours, device="dev-1", ok=True):
        details = json.dumps({"device.uid": device, "patch_activity.success": ok})  # made up for the test
        return (f"p{n}", "device", "patch", "install", hours * hour, None, None, None, None, details, None, None)

    steps = [
        # The patches run ahead of the alerts; one lands twice, one alert has no time.
        ([alert(1, "dev-1", 100)], [patch(1, 76), patch(2, 75.99), patch(3, 101), patch(3, 101), patch(9, 130)]),
        ([alert(2, "dev-1", 102), alert(3, "dev-2", 102), alert(4, "dev-1", None)], []),
        ([alert(5, "dev-1", 125), alert(6, "dev-1", 130)], [patch(4, 129, ok=None), patch(5, 128.5, ok=False)]),
    ]
    for number, (alerts_landed, logs_landed) in enumerate(steps):
        for name, table, rows in (("alerts", schemas.ALERTS, alerts_landed), ("logs", schemas.ACTIVITY_LOGS, logs_landed)):
            landed = spark.createDataFrame(rows, schemas.as_struct(table))
            landed.coalesce(1).write.parquet(f"{scratch}/{name}/step={number}")
        start_alert_patch_stream(
            spark, f"{scratch}/alerts", f"{scratch}/logs", f"{scratch}/out", f"{scratch}/ckpt"
        ).awaitTermination()
    pairs = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted((r["alert_uid"], r["patch_id"], r["patch_activity_success"]) for r in pairs) == [
        ("a1", "p1", True),
        ("a2", "p3", True),
        ("a5", "p3", True),
        ("a6", "p5", False),
        ("a6", "p9", True),
    ]


def test_rows_of_one_device_meet_in_slices_of_time(spark):
    alerts = spark.createDataFrame([], schemas.as_struct(schemas.ALERTS))
    logs = spark.createDataFrame([], schemas.as_struct(schemas.ACTIVITY_LOGS))
    # A key of the device alone would bring all rows of a busy device to one task.
    plan = alert_patch_pairs(alerts, logs)._jdf.queryExecution().analyzed().toString()
    join = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert re.search(r"_slice#\d+L? = _patch_slice#\d+L?", join)
