"""Preceding events and episodes against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetlens.operators.timeline import episodes, join_preceding

START = dt.datetime(2026, 1, 1)


def at(minutes: int | None) -> dt.datetime | None:
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


@pytest.fixture()
def many_ranges(spark):
    """Have small inputs dealt into many ranges."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    settings = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("busy", [0.0, 0.4, 1.0])
def test_preceding_event_of_a_busy_device(spark, many_ranges, busy):
    draw = random.Random(int(busy * 10))

    def device() -> str | None:
        return "busy" if draw.random() < busy else draw.choice(["a", "b", "c", "", None])

    patches = [(device(), at(draw.choice([None, *range(60)])), f"p{i:03d}", draw.choice([True, None])) for i in range(150)]
    alerts = [(i, device(), at(draw.choice([None, *range(-5, 70)]))) for i in range(300)]
    found = join_preceding(
        spark.createDataFrame(alerts, "n int, device string, time timestamp_ntz"),
        spark.createDataFrame(patches, "device string, date timestamp_ntz, id string, ok boolean"),
        key="device",
        left_time="time",
        right_time="date",
        right_order="id",
        take={"id": "patch_id", "date": "patch_date", "ok": "ok"},
    )
    expected = []
    for n, name, time in alerts:
        usable = name is not None and time is not None
        earlier = [(p[1], p[2], p[3]) for p in patches if usable and p[0] == name and p[1] and p[1] <= time]
        date, patch, ok = max(earlier, key=lambda p: p[:2], default=(None, None, None))
        expected.append((n, name, time, patch, date, ok))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_episodes_cross_the_borders_of_ranges(spark, many_ranges):
    draw = random.Random(3)
    kinds = [("a", None), ("a", "disk"), (None, None), ("b", "disk")]
    rows = [(*draw.choice(kinds), at(draw.choice([None, *range(0, 3000, 7)]))) for _ in range(200)]
    rows += [("busy", "disk", at(i * 10)) for i in range(300)]  # one long episode
    events = spark.createDataFrame(rows, "device string, label string, time timestamp_ntz")
    found = episodes(events, ["device", "label"], "time", dt.timedelta(minutes=10))
    expected, last = [], {}
    for device, label, time in sorted((r for r in rows if r[2]), key=lambda r: r[2]):
        before, start = last.get((device, label), (None, None))
        if before is None or time - before > dt.timedelta(minutes=10):
            start = time
        last[device, label] = (time, start)
        expected.append((device, label, time, start))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
