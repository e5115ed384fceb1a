"""An accumulating table that upserts each run's rows by key.

Layout under ``target``:

* ``v<version>/_day=<yyyy-MM-dd>/`` – Parquet files of one day as written by
  one run (``_day=none`` for rows without a date);
* ``_commits/`` – JSON lines, one per finished run: version, run id, days.

A run rewrites only the days its rows fall on and those on which the table now
holds their keys, since a row's date may have changed: it reads the current files of
those days, drops the keys it brings (anti-join), adds its rows and writes the
days under a new version. The commit record is written last, so a run that
stops midway leaves no trace in the table and is simply redone; a run id that
is already committed is skipped, so rerunning a window changes nothing.
Reading the table takes, for each day, the files of the newest committed
version that wrote it. Work per run grows with the days it touches, not with
the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetlens.session import ensure_checkpoint_dir

COMMIT_SCHEMA = "version BIGINT, run_id STRING, days ARRAY<STRING>, emptied ARRAY<STRING>"
NO_DAY = "none"


def _commits(spark: SparkSession, target: str) -> list:
    try:
        log = spark.read.schema(COMMIT_SCHEMA).json(f"{target}/_commits")
        return log.collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _day_of(date_col: str) -> F.Column:
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM-dd"), F.lit(NO_DAY))


def _day_paths(target: str, commits: list, days: set[str] | None = None) -> list[str]:
    newest: dict[str, int] = {}
    for c in sorted(commits, key=lambda r: r.version):
        for d in c.days or []:
            newest[d] = c.version
        for d in c.emptied or []:
            newest.pop(d, None)
    return [
        f"{target}/v{v:010d}/_day={d}"
        for d, v in sorted(newest.items())
        if days is None or d in days
    ]


def read_merged(spark: SparkSession, target: str, schema) -> DataFrame:
    """The current rows of the table (empty with ``schema`` before the first run)."""
    paths = _day_paths(target, _commits(spark, target))
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def upsert_by_key(
    spark: SparkSession,
    updates: DataFrame,
    target: str,
    run_id: str,
    key: str = "id",
    date_col: str = "date",
) -> DataFrame:
    """Merge ``updates`` into the table at ``target``; returns the current table.

    New keys are inserted and known keys are replaced by this run's version.
    Rows with a NULL key are not stored. Rows sharing a key within one run are
    expected to be copies; one of them is kept.
    """
    ensure_checkpoint_dir(spark)
    schema = updates.schema
    commits = _commits(spark, target)
    if any(c.run_id == run_id for c in commits):
        return read_merged(spark, target, schema)

    incoming = (
        updates.where(F.col(key).isNotNull())
        .dropDuplicates([key])
        .withColumn("_day", _day_of(date_col))
        .checkpoint()  # computed once, whatever the updates cost
    )
    days = {r[0] for r in incoming.select("_day").distinct().collect()}
    if not days:
        return read_merged(spark, target, schema)

    every_path = _day_paths(target, commits)
    if every_path:
        stored = spark.read.schema(schema).parquet(*every_path)
        moved = stored.join(incoming.select(key), key, "left_semi").select(_day_of(date_col))
        days |= {r[0] for r in moved.distinct().collect()}

    version = max((c.version for c in commits), default=0) + 1
    old_paths = _day_paths(target, commits, days)
    merged = incoming
    if old_paths:
        current = spark.read.schema(schema).parquet(*old_paths).withColumn("_day", _day_of(date_col))
        kept = current.join(incoming.select(key), key, "left_anti")
        merged = kept.unionByName(incoming)
    # Rebalance by day: AQE splits a day holding much of the window over
    # several writers and merges small days, instead of one task per day.
    (
        merged.hint("rebalance", "_day")
        .write.mode("overwrite")
        .partitionBy("_day")
        .parquet(f"{target}/v{version:010d}")
    )
    written = spark.read.parquet(f"{target}/v{version:010d}").select(F.col("_day").cast("string"))
    filled = {r[0] for r in written.distinct().collect()}
    record = spark.createDataFrame(
        [(version, run_id, sorted(filled), sorted(days - filled))], COMMIT_SCHEMA
    )
    record.coalesce(1).write.mode("append").json(f"{target}/_commits")
    return read_merged(spark, target, schema)
