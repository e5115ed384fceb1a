"""Events in time order per key: the last known value, the preceding event, episodes.

A plain window puts all events of a key in one task, and one busy device may hold a large
share of them. Here the events are dealt into ranges of (key, time) instead, so that a busy
key spreads over many tasks; what is known at the end of a range is carried into the next
ones by one small row per range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import ensure_checkpoint_dir

RANGE = "_range"


def in_time_order(events: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deal the events into ranges of ``keys`` and ``order``, numbered in ``_range``.

    The ranges are frozen by a reliable checkpoint, so that a task that runs again cannot
    move an event to another range.
    """
    ensure_checkpoint_dir(events.sparkSession)
    ranged = events.repartitionByRange(*keys, *order).withColumn(RANGE, F.spark_partition_id())
    return ranged.checkpoint()


def last_known(
    ranged: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    include_own: bool = True,
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` among the events of the same keys so far.

    ``ranged`` comes from ``in_time_order`` with the same keys and order. NULL keys form keys
    of their own. With ``include_own=False`` only the events before each one count.
    """
    valued = ranged.withColumn("_value", value)
    inside = Window.partitionBy(RANGE, *keys).orderBy(*order)
    # Events of equal order share what is known, whichever of them comes first.
    until = (
        inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        if include_own
        else inside.rowsBetween(Window.unboundedPreceding, -1)
    )
    # What a range knows of its last key: rows with a value sort after those without.
    key = F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    newest = F.struct(key.alias("key"), F.col("_value").isNotNull().alias("known"), *order, "_value")
    ends = valued.groupBy(RANGE).agg(F.max(newest).alias("end"))  # a row per range
    by_key = Window.partitionBy("end.key").orderBy(RANGE)
    carried = ends.select(
        F.lead(RANGE).over(Window.orderBy(RANGE)).alias("_next"),
        F.col("end.key").alias("_key"),
        F.last("end._value", ignorenulls=True)
        .over(by_key.rowsBetween(Window.unboundedPreceding, 0))
        .alias("_carried"),
    )
    same_key = [F.col(k).eqNullSafe(F.col(f"_key._k{i}")) for i, k in enumerate(keys)]
    found = valued.withColumn("_found", F.last("_value", ignorenulls=True).over(until))
    return (
        found.join(F.broadcast(carried), [F.col(RANGE) == F.col("_next"), *same_key], "left")
        .withColumn(name, F.coalesce("_found", "_carried"))
        .drop("_value", "_found", "_next", "_key", "_carried")
    )


def join_preceding(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_order: str,
    take: dict[str, str],
) -> DataFrame:
    """Every row of ``left`` with the last row of ``right`` of the same key that is not later.

    An equal time counts; of several rows with that time the one with the greatest
    ``right_order`` is taken. ``take`` maps columns of ``right`` to their names in the result.
    Left rows without such a row, or with a NULL key or time, get NULLs.
    """
    taken = F.struct(*[F.col(column).alias(name) for column, name in take.items()])
    blank = F.lit(None).cast(right.select(taken.alias("t")).schema["t"].dataType)
    dated = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    rows = F.struct(*[F.col(c) for c in left.columns])
    tie = right.schema[right_order].dataType
    earlier = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_on"),
        F.col(right_time).alias("_time"),
        F.lit(0).alias("_side"),
        F.col(right_order).alias("_tie"),
        F.lit(None).cast(left.select(rows.alias("r")).schema["r"].dataType).alias("_row"),
        taken.alias("_taken"),
    )
    later = left.where(dated).select(
        F.col(key).alias("_on"),
        F.col(left_time).alias("_time"),
        F.lit(1).alias("_side"),  # after the right rows of the same time
        F.lit(None).cast(tie).alias("_tie"),
        rows.alias("_row"),
        blank.alias("_taken"),
    )
    order = ["_time", "_side", "_tie"]
    merged = in_time_order(earlier.unionByName(later), ["_on"], order)
    matched = last_known(merged, ["_on"], order, F.col("_taken"), "_last").where("_row IS NOT NULL")
    unmatched = left.where(~dated).select(rows.alias("_row"), blank.alias("_last"))
    return matched.select("_row", "_last").unionByName(unmatched).select("_row.*", "_last.*")


def episodes(events: DataFrame, keys: Sequence[str], time: str, max_gap: dt.timedelta) -> DataFrame:
    """Add ``episode_start``: when the episode began that each event belongs to.

    In time order an event continues the episode of the one before it, of the same keys, if
    it comes at most ``max_gap`` later. NULL keys form series of their own; events without a
    time are left out.
    """
    ranged = in_time_order(events.where(F.col(time).isNotNull()), keys, [time])
    before = last_known(ranged, keys, [time], F.col(time), "_before", include_own=False)
    gap = F.lit(max_gap)
    begins = F.col("_before").isNull() | (F.col(time) > F.col("_before") + gap)
    return last_known(
        before.withColumn("_begins", F.when(begins, F.col(time))), keys, [time], F.col("_begins"), "episode_start"
    ).drop("_before", "_begins", RANGE)
