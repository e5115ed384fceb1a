"""Device state through time, read from the dated snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.distributed import broadcast_if_small, join_splitting_hot_keys

STALENESS_FLAGS = ["no_audit_last_30_days", "offline_last_30_days", "no_reboot_last_30_days"]


def device_states(history: DataFrame) -> DataFrame:
    """One row per snapshot and device, each flag the highest over the device's rows."""
    return (
        history.where("uid IS NOT NULL")
        .groupBy("snapshot_time", "uid")
        .agg(*[F.max(flag).alias(flag) for flag in STALENESS_FLAGS])
    )


def device_status_changes(history: DataFrame, snapshot_times: DataFrame) -> DataFrame:
    """What changed for each device from one snapshot to the next.

    ``change`` is 'added', 'removed' or 'changed' (a staleness flag differs), at the later
    snapshot's time and with its flags. ``snapshot_times`` also lists snapshots without rows,
    which remove every device. Each device is compared with its own rows only: a device has
    one row per snapshot, so none is too large for a window.
    """
    numbered = snapshot_times.select(
        "snapshot_time",
        F.row_number().over(Window.orderBy("snapshot_time")).alias("_n"),
        F.lead("snapshot_time").over(Window.orderBy("snapshot_time")).alias("_next_time"),
    )  # a row per snapshot
    flags = F.struct(*STALENESS_FLAGS)
    own = Window.partitionBy("uid").orderBy("_n")
    seen = device_states(history).join(broadcast_if_small(numbered), "snapshot_time")
    seen = seen.select(
        "*",
        F.lag("_n").over(own).alias("_before"),
        F.lag(flags).over(own).alias("_old"),
        F.lead("_n").over(own).alias("_after"),
    )
    present = F.coalesce(F.col("_before") == F.col("_n") - 1, F.lit(False))
    arrived = F.when((F.col("_n") > 1) & ~present, "added").when(present & (F.col("_old") != flags), "changed")
    stays = F.coalesce(F.col("_after") == F.col("_n") + 1, F.lit(False))
    left = F.when(F.col("_next_time").isNotNull() & ~stays, "removed")
    none = [F.lit(None).cast("int").alias(flag) for flag in STALENESS_FLAGS]
    changes = F.array(
        F.struct("snapshot_time", arrived.alias("change"), *STALENESS_FLAGS),
        F.struct(F.col("_next_time").alias("snapshot_time"), left.alias("change"), *none),
    )
    return seen.select("uid", F.inline(changes)).where("change IS NOT NULL")


def state_at_events(
    events: DataFrame, history: DataFrame, snapshot_times: DataFrame, hot_rows: int = 1_000_000
) -> DataFrame:
    """Each event with the staleness its device had in the snapshot that held at its ``date``.

    A snapshot holds from its own time until the next one's. Events find theirs by day: each
    day lists the snapshots that hold in it, so every event meets only a few. Events before
    the first snapshot or without a date get no ``snapshot_time``; devices that the snapshot
    lacks get no flags. Devices with more than ``hot_rows`` events in a snapshot are joined
    apart from the others.
    """
    until = F.lead("snapshot_time").over(Window.orderBy("snapshot_time"))
    held = snapshot_times.select("snapshot_time", until.alias("_until"))
    days = F.sequence(F.to_date("snapshot_time"), F.to_date(F.coalesce("_until", "snapshot_time")))
    by_day = held.select("snapshot_time", "_until", F.explode(days).alias("_day"))
    # The last snapshot holds on; later events find it on its own day.
    last_day = snapshot_times.select(F.max(F.to_date("snapshot_time"))).scalar()
    dated = events.withColumn("_event_day", F.least(F.to_date("date"), last_day))
    holds = (
        (F.col("_event_day") == F.col("_day"))
        & (F.col("date") >= F.col("snapshot_time"))
        & (F.col("_until").isNull() | (F.col("date") < F.col("_until")))
    )
    placed = dated.join(broadcast_if_small(by_day), holds, "left").withColumn(
        "_state", F.struct("snapshot_time", "device_uid")
    )
    states = device_states(history).select(F.struct("snapshot_time", "uid").alias("_held"), *STALENESS_FLAGS)
    joined = join_splitting_hot_keys(placed, states, "_state", "_held", how="left", hot_rows=hot_rows)
    return joined.select(*events.columns, "snapshot_time", *STALENESS_FLAGS)
