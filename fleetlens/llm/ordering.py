"""Running totals over a global order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import ensure_checkpoint_dir


def running_totals(rows: DataFrame, order: list[Column], size: str) -> DataFrame:
    """Add ``position`` (rows before this one) and ``before`` (their sum of ``size``).

    The rows are dealt into ranges of the order, and a checkpoint freezes the
    ranges so that a task that runs again cannot move a row. Each range starts at
    the total of those before it: one small row per range. ``order`` should end in
    columns that tell nearly all rows apart, so that no range is overfull; rows
    that tie get their places in any order. Keep the rows narrow: they are
    shuffled twice.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys = [key.alias(f"_key{i}") for i, key in enumerate(order)]
    names = [f"_key{i}" for i in range(len(order))]
    ranges = (
        rows.select("*", *keys)
        .repartitionByRange(*names)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum(size).alias("_size"))
        .select(
            "_range",
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
            F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size"),
        )
    )
    inside = Window.partitionBy("_range").orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranges.withColumns(
            {
                "position": F.count(F.lit(1)).over(inside),
                "before": F.coalesce(F.sum(size).over(inside), F.lit(0)),
            }
        )
        .join(F.broadcast(starts), "_range")
        .withColumns(
            {
                "position": F.col("position") + F.col("_rows"),
                "before": (F.col("before") + F.col("_size")).cast("long"),
            }
        )
        .drop("_range", "_rows", "_size", *names)
    )
