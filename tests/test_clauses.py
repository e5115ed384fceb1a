"""Single clauses with values written out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.activity import filter_activity_logs, parse_details
from fleetlens.operators.alerts import status_text, summary_columns
from fleetlens.plans import common, stream_jobs
from fleetlens.sources.merge import upsert_by_key
from fleetlens.sources.sinks import bag_fingerprint, replace_table


def test_run_instant_defaults_to_now(spark, monkeypatch):
    monkeypatch.delenv("FLEETLENS_AS_OF", raising=False)
    before = spark.conf.get("spark.fleetlens.asOf")
    spark.conf.unset("spark.fleetlens.asOf")
    try:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        assert abs(common.run_as_of(spark) - now) < dt.timedelta(seconds=5)
    finally:
        spark.conf.set("spark.fleetlens.asOf", before)


def test_bounds_keep_fractions_of_a_second(spark):
    logs = spark.sql(
        "SELECT id, timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, s) date "
        "FROM VALUES (1, 1.25), (2, 1.5), (3, 2.25), (4, 2.5) t(id, s)"
    )
    start = dt.datetime(2026, 1, 1)
    kept = filter_activity_logs(
        logs.withColumns({c: F.lit(None) for c in ("entity", "category", "action", "site_id")})
        .withColumn("user", F.struct(F.lit(1).alias("id"))),
        start + dt.timedelta(seconds=1.5),
        start + dt.timedelta(seconds=2.5),
    )
    assert sorted(r["id"] for r in kept.collect()) == [2, 3]


def test_text_behind_an_object_is_malformed(spark):
    rows = [('{"uid": "a"}',), ('{"uid": "a"} tail',), ('{"uid": "a"}, {}',), ("{",), (None,)]
    details = spark.createDataFrame(rows, "details string").select(parse_details(F.col("details"))["uid"])
    assert [r[0] for r in details.collect()] == ["a", None, None, None, None]


def test_text_keys_of_details_keep_json_strings_only(spark):
    rows = [
        '{"device.uid": 12, "uid": "a", "patch_activity.run_date": 5, "entity": null}',
        '{"device.uid": {"x": 1}, "uid": true, "patch_activity.run_date": 6, "entity": "12"}',
        '{"device.uid": "d", "uid": "b", "patch_activity.run_date": 7, "entity": ""}',
        '{"device.uid": 12} tail',
    ]
    parsed = parse_details(F.col("details"))
    names = ["device.uid", "uid", "patch_activity.run_date", "entity"]
    found = spark.createDataFrame([(r,) for r in rows], "details string").select(
        *[parsed[n].alias(str(i)) for i, n in enumerate(names)]
    )
    assert [tuple(r) for r in found.collect()] == [
        (None, "a", 5, None),
        (None, None, 6, "12"),
        ("d", "b", 7, ""),
        (None, None, None, None),
    ]


def test_samples_given_as_text_and_odd_volumes(spark):
    script = '{"@class": "script_ctx", "samples": %s}'
    rows = spark.createDataFrame([(script % '"{\\"Status\\": \\"x\\"}"',)], "c string")
    assert rows.select(status_text(F.col("c"))).first()[0] is None
    # A sample may itself be called samples; it comes back as it was sent.
    nested = '{"@class": "comp_script_ctx", "samples": {"samples": "Disk Full"}}'
    row = spark.createDataFrame([(nested,)], "c string").select(
        summary_columns(F.col("c"))["samples_json"], status_text(F.col("c"))
    )
    assert tuple(row.first()) == ('{"samples":"Disk Full"}', "samples - disk full")
    disk = '{"@class": "perf_disk_usage_ctx", "totalVolume": "%s", "freeSpace": "%s"}'
    pairs = [("nan", "1"), ("5f", "1"), ("4", "1")]
    volumes = spark.createDataFrame([(disk % p,) for p in pairs], "c string")
    percent = volumes.select(summary_columns(F.col("c"))["disk_percent_remaining"])
    assert [r[0] for r in percent.collect()] == [None, None, 25.0]


def test_fingerprint_tells_where_a_null_stands(spark):
    a, b = (spark.createDataFrame([r], "x string, y string") for r in (("a", None), (None, "a")))
    assert bag_fingerprint(a) != bag_fingerprint(b)


def test_a_failed_replacement_keeps_the_old_table(spark, scratch):
    replace_table(spark.range(3).toDF("n"), "replaced_numbers", scratch)
    broken = spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("n"))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(broken, "replaced_numbers", scratch)
    assert spark.table("replaced_numbers").count() == 3
    assert replace_table(spark.range(5).toDF("n"), "replaced_numbers", scratch).count() == 5


def test_an_id_whose_date_moves_leaves_one_row(spark, scratch):
    def run(rows: list[tuple], run_id: str) -> dict:
        updates = spark.createDataFrame(rows, "id string, date timestamp_ntz, v int")
        found = upsert_by_key(spark, updates, scratch, run_id).collect()
        assert len(found) == len({r["id"] for r in found})
        return {r["id"]: r["v"] for r in found}

    day = [dt.datetime(2026, 1, n) for n in (1, 2, 3)]
    assert run([("a", day[0], 1), ("b", day[1], 1), ("c", None, 1)], "r1") == {"a": 1, "b": 1, "c": 1}
    assert run([("a", day[1], 2), ("c", day[2], 2)], "r2") == {"a": 2, "b": 1, "c": 2}
    assert run([("a", day[0], 3)], "r3") == {"a": 3, "b": 1, "c": 2}


def test_streams_read_table_folders_and_resume(spark, scratch, data_root):
    whole = f"{data_root}/sf0.001"
    for table in ("rmm_alerts", "rmm_activity_logs"):
        rows = spark.read.parquet(f"{whole}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (stream_jobs.alert_stream_classify, stream_jobs.patch_log_stream):
        assert bag_fingerprint(job(spark, scratch)) == bag_fingerprint(job(spark, whole))
    spark.conf.set("spark.fleetlens.streamRoot", f"{scratch}/streams")
    try:
        first = stream_jobs.alert_stream_classify(spark, scratch).count()
        assert stream_jobs.alert_stream_classify(spark, scratch).count() == first
        more = spark.read.parquet(f"{whole}/rmm_alerts.parquet").limit(7)
        more.write.mode("append").parquet(f"{scratch}/rmm_alerts.parquet")
        assert stream_jobs.alert_stream_classify(spark, scratch).count() == first + 7
    finally:
        spark.conf.unset("spark.fleetlens.streamRoot")
