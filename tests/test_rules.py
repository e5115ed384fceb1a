"""Exact-value tests of the domain rules on small rows built here.

Run instant throughout: 2024-01-31 00:00:00 UTC. The operating-system strings,
support dates and patch titles below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions import patterns as P
from fleetlens.functions.expressions import extract_group
from fleetlens.operators import activity, alerts, devices, lifecycle, marts

AS_OF = dt.datetime(2024, 1, 31)
MS = 1000

OS_VECTORS = [
    # operating_system, os_name, os_build, release_info, os_type, edition, lts
    ("Microsoft Windows 10 Pro 10.0.19045", "Microsoft Windows 10 Pro", "10.0.19045", "10", "Microsoft", "Workstation", False),
    ("Microsoft Windows 11 Enterprise 10.0.22631", "Microsoft Windows 11 Enterprise", "10.0.22631", "11", "Microsoft", "Enterprise", False),
    ("Microsoft Windows Server 2019 Standard 10.0.17763", "Microsoft Windows Server 2019 Standard", "10.0.17763", "2019", "Microsoft", "Standard", False),
    ("Microsoft Windows Server 2012 R2 Datacenter 6.3.9600", "Microsoft Windows Server 2012 R2 Datacenter", "6.3.9600", "2012 R2", "Microsoft", "Standard", False),
    ("Microsoft Windows 10 IoT Enterprise LTSC 10.0.19044", "Microsoft Windows 10 IoT Enterprise LTSC", "10.0.19044", "10", "Microsoft", "Enterprise", True),
    ("Microsoft Windows 10 IoT Core 10.0.16299", "Microsoft Windows 10 IoT Core", "10.0.16299", "10", "Microsoft", "IoT", False),
    ("Linux Ubuntu 22.04.3 LTS", "Linux Ubuntu", "22.04.3", "22.0", "Linux", None, True),
    ("macOS 14.2.1", "macOS", "14.2.1", "14.2", "MacOS", None, False),
    (None, None, None, None, "Unknown", None, False),
]


def _device_row(i, os_text, category="Desktop", **over):
    row = {f.name: None for f in schemas.as_struct(schemas.DEVICES).fields}
    row.update(id=i, uid=f"u{i}", operatingSystem=os_text, hostname=f"host-{i}")
    row["deviceType"] = {"category": category, "type": "t"}
    row.update(over)
    return row


def _devices(spark, rows):
    return spark.createDataFrame(rows, schemas.as_struct(schemas.DEVICES))


def test_os_vectors(spark):
    rows = [_device_row(i, v[0]) for i, v in enumerate(OS_VECTORS)]
    staged = devices.stage_devices(_devices(spark, rows), AS_OF)
    got = {
        r.id: (r.operating_system, r.os_name, r.os_build, r.release_info, r.os_type, r.os_release_edition, r.os_is_lts)
        for r in staged.collect()
    }
    for i, v in enumerate(OS_VECTORS):
        assert got[i] == v, (i, got[i])


def test_sentinel_os_text_is_missing(spark):
    rows = [_device_row(1, "null"), _device_row(2, ""), _device_row(3, "NULL 1.2.3")]
    got = {r.id: r for r in devices.stage_devices(_devices(spark, rows), AS_OF).collect()}
    assert got[1].operating_system is None and got[1].os_type == "Unknown"
    assert got[2].operating_system is None
    # Sentinels are whole-cell and case-sensitive.
    assert got[3].operating_system == "NULL 1.2.3" and got[3].os_build == "1.2.3"


@pytest.mark.parametrize(
    "pattern,text,expected",
    [
        (P.CLOUD_HOST, "EC2AMAZ-1A2B", "EC2AMAZ"),
        (P.CLOUD_HOST, "IP-10-0-0-1", "IP-"),
        (P.CLOUD_HOST, "EC2AMAZON", None),
        (P.PATCH_TITLE, "2024-01 Cumulative Update (KB5034122)", "2024-01 Cumulative Update"),
        (P.PATCH_TITLE, "Driver Update Package", "Driver Update"),
        (P.PATCH_TITLE, "Firmware", None),
        (P.KB_ID, "Rollup (KB1) (KB22)", "KB22"),
        (P.KB_ID, "Definitions KB2267602", None),
        (P.HRESULT, "HResult : 0x80240022", "0x80240022"),
        (P.HRESULT_JOB, "HResult : 0x80240022", None),
        (P.HRESULT_JOB, "HResult : 0x80240022\nDone", "0x80240022"),
        (P.UPDATE_SOURCE, "Update Source : Windows Update", "Windows"),
        (P.MESSAGE_TEXT, "Message Text : Install failed\nDone", "Install failed"),
        (P.MESSAGE_TEXT, "Message Text : \nDone", ""),
        (P.ADVISORY_CYCLE, "10, version 22H2 (E)(W)", "10"),
        (P.OS_NAME, "abc\r def 10.0.1", "abc\r def"),
    ],
)
def test_single_patterns(spark, pattern, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    # The message and the OS name are the two groups that can capture ''.
    may_be_empty = pattern in (P.MESSAGE_TEXT, P.OS_NAME)
    got = df.select(extract_group(F.col("t"), pattern, may_be_empty=may_be_empty)).first()[0]
    assert got == expected


def test_humanize_and_percentage_and_staleness(spark):
    cutoff_ms = int((AS_OF - dt.datetime(1970, 1, 1)).total_seconds() * MS) - 30 * 86400 * MS
    rows = [
        _device_row(1, None, antivirus={"antivirusProduct": "x", "antivirusStatus": "RunningAndUpToDate"},
                    patchManagement={"patchStatus": "NoAV", "patchesApprovedPending": 1, "patchesNotApproved": 5, "patchesInstalled": 2},
                    lastAuditDate=cutoff_ms, online=False, lastSeen=cutoff_ms - 1000, lastReboot=None),
        _device_row(2, None, antivirus={"antivirusProduct": "x", "antivirusStatus": ""},
                    patchManagement={"patchStatus": "Running And", "patchesApprovedPending": 0, "patchesNotApproved": 0, "patchesInstalled": 0},
                    online=True, lastSeen=0),
        _device_row(3, None, patchManagement={"patchStatus": None, "patchesApprovedPending": 31, "patchesNotApproved": 0, "patchesInstalled": 1}),
        _device_row(4, None, patchManagement={"patchStatus": None, "patchesApprovedPending": 1, "patchesNotApproved": 0, "patchesInstalled": None}),
        _device_row(5, None, patchManagement=None, antivirus=None, deviceType=None),
    ]
    got = {r.id: r for r in devices.stage_devices(_devices(spark, rows), AS_OF).collect()}
    assert got[1].antivirus_status == "Running And Up To Date"
    assert got[1].patch_status == "No A V"
    assert got[2].antivirus_status is None
    assert got[2].patch_status == "Running  And"
    assert got[1].patch_status_percentage == 66.67
    assert got[2].patch_status_percentage == 0.0
    assert got[3].patch_status_percentage == 3.12
    assert got[4].patch_status_percentage is None
    assert got[5].patch_status_percentage is None and got[5].is_server is False
    # Exactly 30 days old is not stale; one second older is; NULL is 0.
    assert got[1].no_audit_last_30_days == 0
    assert got[1].offline_last_30_days == 1
    assert got[1].no_reboot_last_30_days == 0
    assert got[2].adjusted_last_seen == AS_OF and got[2].offline_last_30_days == 0


def test_server_flag_and_cloud_tags(spark):
    rows = [
        _device_row(1, None, category="Virtual SERVER", hostname="ec2amaz-1a2b"),
        _device_row(2, None, category=None, hostname=" EC2AMAZ-1"),
        _device_row(3, None, category="desktop", hostname="ip-10-0-0-1"),
        _device_row(4, None, hostname="EC2AMAZON1"),
        _device_row(5, None, hostname=""),
        _device_row(6, None, hostname="kasse-straße"),
        # Word characters are ASCII: a non-ASCII letter after the prefix is a boundary.
        _device_row(7, None, hostname="ec2amazé1"),
        _device_row(8, None, hostname="ip-é"),
    ]
    got = {r.id: r for r in devices.stage_devices(_devices(spark, rows), AS_OF).collect()}
    assert got[1].is_server and got[1].cloud_category == "AWS" and got[1].cloud_type == "Workspace"
    assert not got[2].is_server and got[2].cloud_category is None
    assert got[3].cloud_category == "AWS"
    assert got[4].cloud_category is None
    assert got[5].hostname is None and got[5].cloud_type is None
    assert got[6].hostname == "KASSE-STRASSE"
    assert got[7].cloud_category == "AWS"
    assert got[8].cloud_category is None


LIFECYCLE_SEED = [
    # cycle, label, server, lts, build, eol -> release_info, edition, service_pack, rows
    ("10-22h2", "10 22H2", False, False, "10.0.19045", "2025-10-14", "10", "Standard", None, 3),
    ("11-23h2-e", "11 23H2 (E)", False, False, "10.0.22631", "2024-01-31", "11", "Enterprise", None, 1),
    ("11-23h2-w", "11 23H2 (W)", False, False, "10.0.22631", None, "11", "Workstation", None, 1),
    ("10-21h2-iot-lts", "10 21H2 IoT (LTS)", False, True, "10.0.19044", "2032-01-13", "10", "IoT", None, 1),
    ("2019", None, True, True, "10.0.17763", "2029-01-09", "2019", "Standard", None, 6),
    ("2012-R2", None, True, True, "6.3.9600", "2023-10-10", "2012 R2", "Standard", None, 6),
    ("2008-R2-SP1", None, True, None, "6.1.7601", "2020-01-14", "2008 R2", "Standard", "SP1", 3),
    ("23H2", None, True, False, "10.0.25398", "2025-10-24", "23H2", "Standard", None, 3),
]


def _feed(spark):
    rows = [
        ("windows-server" if server else "windows", i, cycle, label, "2020-01-01", eol, None, build, None, lts)
        for i, (cycle, label, server, lts, build, eol, *_rest) in enumerate(LIFECYCLE_SEED)
    ]
    return spark.createDataFrame(rows, schemas.as_struct(schemas.EOL_WINDOWS))


def test_lifecycle_parse_and_fan_out(spark):
    feed = _feed(spark)
    parsed = {r.cycle: r for r in lifecycle.parse_release_cycle(lifecycle.normalize_lifecycle(feed)).collect()}
    staged = lifecycle.stage_lifecycle(feed).collect()
    assert len(staged) == 24
    for cycle, _l, _s, _lts, _b, _e, info, edition, sp, rows in LIFECYCLE_SEED:
        assert parsed[cycle].release_info == info
        assert parsed[cycle].os_release_edition == edition
        assert parsed[cycle].service_pack == sp
        assert len([r for r in staged if r.cycle.startswith(cycle)]) == rows, cycle
    ltsc = [r for r in staged if r.cycle.endswith("-ltsc")]
    assert all(r.os_is_lts for r in ltsc) and len(ltsc) == 6


def test_marts_on_seed(spark):
    feed = _feed(spark)
    lc = lifecycle.stage_lifecycle(feed)
    rows = []
    for i, v in enumerate(OS_VECTORS):
        server = v[0] is not None and "Server" in v[0]
        rows.append(_device_row(i, v[0], category="Server" if server else "Desktop"))
    devs = devices.stage_devices(_devices(spark, rows), AS_OF)
    mart = marts.device_lifecycle_mart(devs, lc, AS_OF).collect()
    assert len(mart) == 9
    matched = {r.id: r for r in mart if r["OS EOL Date"] is not None}
    assert sorted(matched) == [0, 1, 2, 3]
    assert {r.id for r in mart if r["Is EOL"] is False} == {0, 2}

    logs = spark.createDataFrame(
        [(f"{i:016d}", "patch", f"u{i}") for i in range(len(OS_VECTORS))],
        "id string, category string, device_uid string",
    ).withColumns(
        {
            c: F.lit(None).cast(t)
            for c, t in [
                ("action", "string"), ("date", "timestamp_ntz"), ("site_name", "string"),
                ("device_hostname", "string"), ("patch_activity_patch_title", "string"),
                ("source_forwarded_ip", "string"), ("patch_activity_hresult", "string"),
                ("patch_activity_kb_id", "string"), ("patch_activity_action", "string"),
                ("patch_activity_success", "boolean"),
                ("patch_activity_patch_install_start", "timestamp_ntz"),
                ("patch_activity_patch_install_end", "timestamp_ntz"),
            ]
        }
    )
    events = marts.patch_events_mart(logs, devs, lc, AS_OF).collect()
    assert len(events) == 18
    assert sorted(r.id for r in events) == list(range(1, 19))


def test_info_lines_and_install_minutes(spark):
    df = spark.createDataFrame([("a\nb\n",), ("",), (None,), ("x\r\ny",)], "t string")
    got = [r[0] for r in df.select(activity.info_lines(F.col("t"))).collect()]
    assert got == [["a", "b", ""], [], [], ["x\r", "y"]]
    ms = spark.createDataFrame(
        [(0, 100001), (60000, 0), (0, None), (0, 30), (0, 9639), (9639, 0)], "s long, e long"
    )
    got = [r[0] for r in ms.select(activity.install_minutes_from_millis(F.col("s"), F.col("e"))).collect()]
    # 9639 ms is exactly 0.16065 minutes: the tie rounds away from zero.
    assert got == [1.6667, -1.0, None, 0.0005, 0.1607, -0.1607]
    ts = ms.select(
        *[
            (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col(c) / 1000)).alias(c)
            for c in ("s", "e")
        ]
    )
    got_ts = [r[0] for r in ts.select(activity.install_minutes_from_ts(F.col("s"), F.col("e"))).collect()]
    assert got_ts == got


def test_alert_rules(spark):
    contexts = [
        # Made-up alert contexts covering the labelling rules.
        ('{"@class": "online_offline_status_ctx", "status": "OFFLINE"}', "Offline Alert"),
        ('{"@class": "perf_disk_usage_ctx", "diskName": "C:", "totalVolume": 200, "freeSpace": 25}', "Disk Usage High"),
        ('{"@class": "perf_disk_usage_ctx", "diskName": "c:"}', None),
        ('{"@class": "perf_resource_usage_ctx", "percentage": 91.5, "type": "MEMORY"}', "CPU High"),
        ('{"@class": "comp_script_ctx", "samples": {"Result": "Sophos endpoint missing"}}', "Sophos Automation Failed"),
        ('{"@class": "srvc_status_ctx", "serviceName": "Print Spooler Service", "status": "STOPPED"}', "Printspooler Stopped"),
        ('{"@class": "comp_script_ctx", "samples": {"Status": "Manual Maintenance"}}', "Backup Failed"),
        ('{"@class": "comp_script_ctx", "samples": {"alert": "private public profile is disabled"}}', "Windows Firewall Disabled"),
        ('{"@class": "comp_script_ctx", "samples": {"STATUS": "Domain Zone DISABLED!"}}', "Windows Firewall Disabled"),
        ('{"@class": "comp_script_ctx", "samples": {"status": "agent WebRemote session failed"}}', "DattoRMM WebRemote Error"),
        ('{"@class": "comp_script_ctx", "samples": {"Result": "other RMM agent detected"}}', "Competitor RMM Found"),
        ('{"@class": "comp_script_ctx", "samples": {"Alert": "Healthy"}}', "Competitor RMM Found"),
        ('{"@class": "comp_script_ctx", "samples": {"alert": "OpenDNS roaming client missing"}}', "OpenDNS Automation Failed"),
        ('{"@class": "comp_script_ctx", "samples": {"status": "WSUS server unreachable"}}', "WSUS Misconfigured"),
        ('{"@class": "eventlog_ctx", "logName": "System"}', None),
        ("{not json", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in contexts], "ctx string")
    got = [r[0] for r in df.select(alerts.alert_label(F.col("ctx"))).collect()]
    assert got == [label for _, label in contexts]
    summary = df.select(alerts.summary_columns(F.col("ctx"))["disk_percent_remaining"]).collect()
    assert summary[1][0] == 12.5


def test_status_text_and_diagnostics(spark):
    df = spark.createDataFrame(
        [
            ('{"@class": "comp_script_ctx", "samples": {"status": "Agent Down"}}',),
            ('{"@class": "comp_script_ctx", "samples": {"Status": "Manual Maintenance"}}',),
            ('{"@class": "comp_script_ctx", "samples": "plain"}',),
            ('{"@class": "srvc_status_ctx", "status": "x"}',),
        ],
        "ctx string",
    )
    got = [r[0] for r in df.select(alerts.status_text(F.col("ctx"))).collect()]
    assert got == ["agent down", "status - manual maintenance", None, None]
    d = spark.createDataFrame([("a\r\nb",), ("",), (None,), ("x" * 600,), ("nan",)], "d string")
    got = [r[0] for r in d.select(alerts.truncate_diagnostics(F.col("d"))).collect()]
    assert got == ["a  b", None, None, "x" * 500, "nan"]


def test_response_actions_default(spark):
    df = spark.createDataFrame([(None,), ([],)], f"a array<{schemas.RESPONSE_ACTION}>")
    got = [r[0] for r in df.select(alerts.response_actions_json(F.col("a"))).collect()]
    assert got[0] == alerts.DEFAULT_RESPONSE_ACTIONS and got[1] == "[]"


def test_resolved_lookback_pages(spark):
    # Newest alert on pages 1-4 is 9, 5, 6 and 1 days old: pages 1 and 2 stay.
    day = dt.timedelta(days=1)
    rows = [
        (p, AS_OF - age * day) for p, age in [(1, 9), (2, 5), (3, 6), (4, 1)]
    ] + [(2, AS_OF - 30 * day)]
    df = spark.createDataFrame(rows, "page_no long, timestamp timestamp_ntz")
    kept = alerts.resolved_alert_lookback(df, AS_OF).collect()
    assert sorted({r.page_no for r in kept}) == [1, 2] and len(kept) == 3


def test_eol_flag_defaults(spark):
    df = spark.createDataFrame(
        [("a", True, True, dt.date(2024, 1, 31)), ("b", False, False, None), ("c", False, None, dt.date(2024, 2, 1))],
        "cycle string, is_server boolean, os_is_lts boolean, eol_date date",
    )
    got = {r.cycle: (r.is_eol_device, r.is_eol_patch) for r in lifecycle.eol_flags(df, AS_OF).collect()}
    assert got == {"a": (True, True), "b": (True, False), "c": (False, False)}


def test_release_token_trims_all_white_space(spark):
    rows = [_device_row(1, "Microsoft Windows\t10\t10.0.19045"), _device_row(2, "Windows Server 2012\r\n")]
    got = {r.id: r.release_info for r in devices.stage_devices(_devices(spark, rows), AS_OF).collect()}
    assert got == {1: "10", 2: "2012"}


def test_context_keys_can_be_discovered(spark):
    # Made-up alert contexts with a key outside the usual list.
    df = spark.createDataFrame(
        [
            ('{"@class": "eventlog_ctx", "logName": "System", "eventId": "988"}',),
            ('{"@class": "srvc_status_ctx", "serviceName": "DNS Client", "status": "stopped"}',),
            (None,),
        ],
        "alert_context string",
    )
    keys = alerts.discover_context_keys(df)
    assert keys == ["@class", "eventId", "logName", "serviceName", "status"]
    flat = alerts.flatten_alert_context(df, keys)
    assert "alert_context_log_name" in flat.columns and "alert_context_event_id" in flat.columns
    got = sorted((r.alert_class, r.alert_context_log_name) for r in flat.collect() if r.alert_class)
    assert got == [("eventlog_ctx", "System"), ("srvc_status_ctx", None)]
