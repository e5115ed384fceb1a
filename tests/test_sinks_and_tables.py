"""Snapshots, table replacement, the landed readers and the upsert table."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators.activity import normalize_activity_logs
from fleetlens.sources.landed import read_asset_csv, read_json_records, read_pages, read_product_list
from fleetlens.sources.merge import read_merged, upsert_by_key
from fleetlens.sources.sinks import (
    read_snapshot,
    replace_table,
    snapshot_path,
    write_snapshot,
)

AS_OF = dt.datetime(2024, 1, 31, 13, 5, 9)


def _rows(spark):
    # Made-up staged rows with odd text: quotes, commas, newlines, spaces, Unicode.
    return spark.createDataFrame(
        [
            (1, 'say "hi", then\nleave', dt.datetime(2024, 1, 1, 1, 2, 3, 456789), [1, 2], {"a": "x"}),
            (2, "  padded  ", None, [], None),
            (3, "", dt.datetime(1999, 12, 31), None, {"a": None}),
            (3, "", dt.datetime(1999, 12, 31), None, {"a": None}),
            (4, None, None, [None], {"a": "Zürich"}),
        ],
        "id long, text string, ts timestamp_ntz, arr array<int>, st struct<a:string>",
    )


def test_snapshot_path_layout():
    assert snapshot_path("p", "s", "m", AS_OF, "csv") == "p/s/m/2024/01/31/m_2024_01_31_130509_p_s.csv"
    with pytest.raises(ValueError):
        snapshot_path("p", "s", "m", AS_OF, "xml")


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_snapshot_round_trip(spark, scratch, fmt):
    df = _rows(spark)
    path = write_snapshot(df, scratch, "p", "s", "m", AS_OF, fmt)
    assert path.endswith(snapshot_path("p", "s", "m", AS_OF, fmt))
    back = read_snapshot(spark, path, fmt, df).select(*df.columns)
    if fmt == "csv":
        # CSV cannot tell '' from NULL inside nested JSON; top-level text keeps both.
        assert sorted(back.select("id", "text", "ts").collect()) == sorted(df.select("id", "text", "ts").collect())
    else:
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    # Writing the same run again replaces the snapshot.
    write_snapshot(df.limit(1), scratch, "p", "s", "m", AS_OF, fmt)
    assert read_snapshot(spark, path, fmt, df).count() == 1


def test_replace_table_never_appends(spark, scratch):
    df = _rows(spark)
    replace_table(df, "t_replace", f"{scratch}/t")
    again = replace_table(df.where("id = 1"), "t_replace", f"{scratch}/t")
    assert again.count() == 1


def test_read_pages_keeps_position_and_skips_missing_arrays(spark, scratch):
    pages = {
        1: {"pageDetails": {"nextPageUrl": "n"}, "activities": [{"id": "a", "date": 1.5}, {"id": "a", "date": 1.5}]},
        2: {"pageDetails": {"nextPageUrl": None}, "activities": [{"id": "b", "extra": 1}]},
        3: {"pageDetails": {"nextPageUrl": None}},
        4: {"pageDetails": {"nextPageUrl": None}, "activities": []},
    }
    for n, body in pages.items():
        os.makedirs(f"{scratch}/page_no={n}")
        with open(f"{scratch}/page_no={n}/page.json", "w") as fh:
            json.dump(body, fh)
    got = read_pages(spark, scratch, "activities", schemas.ACTIVITY_LOGS)
    rows = sorted((r.page_no, r.page_pos, r.id, r.date) for r in got.collect())
    assert rows == [(1, 0, "a", 1.5), (1, 1, "a", 1.5), (2, 0, "b", None)]


def test_read_json_records_array_and_object(spark, scratch):
    with open(f"{scratch}/feed.json", "w") as fh:
        json.dump([{"cycle": "b", "lts": True}, {"cycle": "a"}], fh)
    got = read_json_records(spark, f"{scratch}/feed.json", schemas.EOL_WINDOWS).collect()
    assert [(r.doc_pos, r.cycle) for r in got] == [(0, "b"), (1, "a")]
    with open(f"{scratch}/products.json", "w") as fh:
        json.dump(["windows", "windows-server", "windows"], fh)
    prods = read_product_list(spark, f"{scratch}/products.json").collect()
    assert [(r.position, r.product) for r in prods] == [(1, "windows"), (2, "windows-server"), (3, "windows")]


def test_read_asset_csv_quotes_newlines_and_blanks(spark, scratch):
    # Made-up asset export with quoted commas, doubled quotes, CR/LF and blanks.
    text = 'uid,Notes,Model\n1,"a, ""b""\r\nc",\n2,,"Ünïcode"\n'
    with open(f"{scratch}/export.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    got = sorted(read_asset_csv(spark, f"{scratch}/export.csv").collect())
    assert [tuple(r) for r in got] == [("1", 'a, "b"\r\nc', None), ("2", None, "Ünïcode")]


def _raw_logs(spark, rows):
    return spark.createDataFrame(rows, schemas.as_struct(schemas.ACTIVITY_LOGS))


def _log(i, date, action="scan"):
    return (f"{i:04d}", "device", "patch", action, date, None, None, None, None, None, None, None)


def test_upsert_windows_rerun_and_resume(spark, scratch):
    day = 86400.0
    w1 = [_log(1, 1 * day), _log(2, 2 * day), _log(2, 2 * day)]
    w2 = [_log(2, 2 * day, "again"), _log(3, 3 * day), _log(4, None)]
    target = f"{scratch}/table"
    upsert_by_key(spark, normalize_activity_logs(_raw_logs(spark, w1)), target, "w1")
    after = upsert_by_key(spark, normalize_activity_logs(_raw_logs(spark, w2)), target, "w2")
    got = {r.id: r.action for r in after.collect()}
    assert got == {"0001": "scan", "0002": "again", "0003": "scan", "0004": "scan"}
    # Rerunning a committed window changes nothing.
    again = upsert_by_key(spark, normalize_activity_logs(_raw_logs(spark, w1)), target, "w1")
    assert {r.id: r.action for r in again.collect()} == got
    # A run that stopped before its commit leaves no trace and is redone.
    partial = normalize_activity_logs(_raw_logs(spark, [_log(5, 5 * day)]))
    partial.withColumn("_day", F.lit("1970-01-06")).write.partitionBy("_day").parquet(f"{target}/v0000000003")
    schema = normalize_activity_logs(_raw_logs(spark, w1)).schema
    assert "0005" not in {r.id for r in read_merged(spark, target, schema).collect()}
    redone = upsert_by_key(spark, partial, target, "w3")
    assert sorted(r.id for r in redone.collect()) == ["0001", "0002", "0003", "0004", "0005"]


def test_refresh_stages_everything_then_builds_marts_from_tables(spark, data_root, monkeypatch):
    from fleetlens.plans import account_jobs, activity_jobs, common, device_jobs, flows

    data_dir = f"{data_root}/sf0.001"
    formats = {"stage_devices": "json", "stage_alerts": "csv", "stage_sites": "csv"}
    for job, fmt in formats.items():
        spark.conf.set(f"spark.fleetlens.snapshotFormat.{job}", fmt)
    try:
        report = flows.full_refresh(spark, data_dir)
        rows = {r["job"]: r for r in report.collect()}
        assert len(rows) == 11
        for job, row in rows.items():
            if job in ("stage_lifecycle", "device_lifecycle_mart", "patch_events_mart"):
                assert (row["snapshot_format"], row["snapshot_rows"]) == (None, None)
            else:
                assert row["snapshot_format"] == formats.get(job, "parquet")
                assert row["snapshot_rows"] == row["row_count"]
        assert rows["stage_devices"]["row_count"] == device_jobs.normalize_devices(spark, data_dir).count()
        from_tables = spark.table(flows.PATCH_MART.table).drop("id")
        direct = activity_jobs.patch_events_mart(spark, data_dir).drop("id")
        assert sorted(from_tables.collect(), key=str) == sorted(direct.collect(), key=str)
        assert flows.full_refresh(spark, data_dir).collect() == report.collect()
        # A format that does not exist is refused before anything is written.
        spark.conf.set("spark.fleetlens.snapshotFormat.stage_account", "xml")
        monkeypatch.setattr(common, "publish_snapshot_and_table", None)
        with pytest.raises(ValueError, match="xml"):
            flows.full_refresh(spark, data_dir)
    finally:
        for job in (*formats, "stage_account"):
            spark.conf.unset(f"spark.fleetlens.snapshotFormat.{job}")
    monkeypatch.undo()
    # A run that fails while it writes leaves the table as it was.
    before = spark.table(account_jobs.SITES.table).count()
    broken = spark.table(account_jobs.SITES.table).withColumn("id", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, account_jobs.SITES.table)
    assert spark.table(account_jobs.SITES.table).count() == before


def test_history_lists_snapshots_without_rows(spark, scratch):
    from fleetlens.operators.history import device_status_changes
    from fleetlens.sources.sinks import read_snapshot_history, read_snapshot_times

    states = {1: [("a", 0), ("a", 1), ("b", 0), (None, 1)], 2: [("a", 0), ("b", 0), ("c", 1)], 3: [], 4: [("b", 0)]}
    schema = "uid string, no_audit_last_30_days int"
    for day, rows in states.items():
        devices = spark.createDataFrame(rows, schema).withColumns(
            {"offline_last_30_days": F.lit(0), "no_reboot_last_30_days": F.lit(0)}
        )
        write_snapshot(devices, scratch, "rmm", "devices", "api", dt.datetime(2026, 1, day, 5))
    source = (spark, scratch, "rmm", "devices", "api")
    changes = device_status_changes(read_snapshot_history(*source), read_snapshot_times(*source))
    found = sorted((r["snapshot_time"].day, r["uid"], r["change"], r[3]) for r in changes.collect())
    assert found == [
        (2, "a", "changed", 0),
        (2, "c", "added", 1),
        (3, "a", "removed", None),
        (3, "b", "removed", None),
        (3, "c", "removed", None),
        (4, "b", "added", 0),
    ]


def test_bag_fingerprint(spark):
    from fleetlens.sources.sinks import bag_fingerprint

    rows = [(1, "a", None), (2, "b", 1.5), (2, "b", 1.5)]
    base = bag_fingerprint(spark.createDataFrame(rows, "i int, s string, d double"))
    shuffled = bag_fingerprint(spark.createDataFrame(rows[::-1], "i int, s string, d double").repartition(3))
    fewer = bag_fingerprint(spark.createDataFrame(rows[:2], "i int, s string, d double"))
    changed = bag_fingerprint(spark.createDataFrame([(1, "a", None), (2, "b", 1.5), (2, "c", 1.5)], "i int, s string, d double"))
    assert base == shuffled and base != fewer and base != changed


def test_jdbc_reader_validates_its_arguments(spark):
    from fleetlens.sources.jdbc import read_sql_table

    with pytest.raises(ValueError):
        read_sql_table(spark, "jdbc:none", query="select 1", table="t")
    with pytest.raises(ValueError):
        read_sql_table(spark, "jdbc:none", table="t", partition_column="id")


def test_upsert_skips_null_keys(spark, scratch):
    rows = [_log(1, 86400.0), (None, "device", "patch", "scan", 86400.0, None, None, None, None, None, None, None)]
    got = upsert_by_key(spark, normalize_activity_logs(_raw_logs(spark, rows)), f"{scratch}/t", "w1")
    assert [r.id for r in got.collect()] == ["0001"]


def test_command_line_lists_jobs(capsys):
    from fleetlens.__main__ import main

    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "device_lifecycle_mart" in out and "stage_patch_logs" in out


def test_stage_sites_rerun_replaces_and_hides_passwords(spark, data_root):
    from fleetlens.plans import account_jobs
    from fleetlens.plans.common import ORIGIN, PRODUCT, run_as_of, snapshot_root

    data_dir = f"{data_root}/odd"
    first = account_jobs.stage_sites(spark, data_dir).count()
    again = account_jobs.stage_sites(spark, data_dir)
    assert again.count() == first == spark.read.parquet(f"{data_dir}/rmm_sites.parquet").count()
    secrets = {
        r[0]
        for r in spark.read.parquet(f"{data_dir}/rmm_sites.parquet")
        .selectExpr("proxySettings.password")
        .where("length(password) > 0")
        .collect()
    } - {"*****"}
    snapshot = spark.read.parquet(
        f"{snapshot_root(spark)}/{snapshot_path(PRODUCT, 'account_sites', ORIGIN, run_as_of(spark), 'parquet')}"
    )
    for df in (again, snapshot):
        texts = {v for r in df.collect() for v in r if isinstance(v, str)}
        assert not texts & secrets
        assert {r.proxy_settings_password for r in df.collect()} <= {None, "*****"}
