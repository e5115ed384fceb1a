"""OS support-date jobs: staging, fan-outs, end-of-life flags and the patch advisory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import lifecycle as lifecycle_ops
from fleetlens.plans.common import Delivery, raw, run_as_of, staged_lifecycle
from fleetlens.sources.sinks import replace_table

LIFECYCLE = Delivery("stage_lifecycle", "stg_os_lifecycle_windows")
ADVISORY_TABLE = "os_patch_advisory"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "eol_windows")


def normalize_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both support feeds as typed rows with a server marker."""
    return lifecycle_ops.normalize_lifecycle(_feed(spark, data_dir))


def all_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workstation and server feeds, each normalized, as one bag of rows."""
    feed = _feed(spark, data_dir)
    workstation = lifecycle_ops.normalize_lifecycle(feed.where(F.col("feed") == "windows"))
    server = lifecycle_ops.normalize_lifecycle(feed.where(F.col("feed") == lifecycle_ops.SERVER_FEED))
    return workstation.unionByName(server)


def parse_release_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release token, service pack and edition of each support row."""
    parsed = lifecycle_ops.parse_release_cycle(normalize_lifecycle(spark, data_dir))
    return parsed.select("cycle", "release_label", "release_info", "service_pack", "os_release_edition")


def expand_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard rows fanned out into Workstation, Enterprise and Standard rows."""
    return lifecycle_ops.expand_editions(
        lifecycle_ops.parse_release_cycle(normalize_lifecycle(spark, data_dir))
    )


def expand_lts_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """LTS server rows fanned out into '-ltsc' LTS copies and non-LTS copies."""
    return staged_lifecycle(spark, data_dir)


def stage_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both support feeds and replace the lifecycle table (no snapshot)."""
    return replace_table(staged_lifecycle(spark, data_dir), LIFECYCLE.table)


def eol_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past-end-of-life flags of every staged support row."""
    return lifecycle_ops.eol_flags(staged_lifecycle(spark, data_dir), run_as_of(spark))


def advisory_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release-feed rows the advisory considers, ranked within their bucket."""
    return lifecycle_ops.advisory_candidates(raw(spark, data_dir, "support_feed"), run_as_of(spark))


def lifecycle_advisory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patch advisory table, written in full and returned."""
    as_of = run_as_of(spark)
    candidates = lifecycle_ops.advisory_candidates(raw(spark, data_dir, "support_feed"), as_of)
    return replace_table(lifecycle_ops.lifecycle_advisory(candidates, as_of), ADVISORY_TABLE)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose support dates can be tracked, in list order."""
    return raw(spark, data_dir, "eol_products").select("position", "product")
