"""Activity-log jobs: normalize, window, flatten, stage, the patch-event mart and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import activity as activity_ops
from fleetlens.operators import marts as mart_ops
from fleetlens.operators import reports as report_ops
from fleetlens.operators.distributed import number_rows
from fleetlens.plans.common import (
    Delivery,
    distinct_patch_rows,
    normalized_logs,
    preset_logs,
    publish,
    raw,
    run_as_of,
    staged_devices,
    staged_job_logs,
    staged_lifecycle,
    staged_patch_logs,
)

PATCH_LOGS = Delivery("stage_patch_logs", "stg_rmm_activity_logs_patch", "activity_logs_patch")
JOB_LOGS = Delivery("stage_job_logs", "stg_rmm_activity_logs_job", "activity_logs_job")


def normalize_activity_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with site fields, cased entity and hostname, and UTC dates."""
    return normalized_logs(spark, data_dir)


def filter_activity_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patch preset window: category 'patch', the three days before the run."""
    return preset_logs(spark, data_dir, "patch", run_as_of(spark))


def flatten_patch_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with its JSON details as typed columns."""
    return activity_ops.flatten_patch_details(normalized_logs(spark, data_dir))


def patch_info_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log's patch information text split into lines."""
    return activity_ops.patch_info_lines(raw(spark, data_dir, "rmm_activity_logs"))


def parse_patch_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error code, update source and message of each log's installer result."""
    return activity_ops.parse_patch_result(raw(spark, data_dir, "rmm_activity_logs"))


def parse_patch_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short patch title and knowledge-base number of each log's update."""
    return activity_ops.parse_patch_title(raw(spark, data_dir, "rmm_activity_logs"))


def flatten_job_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row flattened with the job variants (hostname kept as '', job error code)."""
    return activity_ops.stage_log_details(normalized_logs(spark, data_dir), job=True)


def install_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log's patch install duration in minutes."""
    return activity_ops.install_minutes(normalized_logs(spark, data_dir))


def number_patch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 'patch' rows numbered 1..n by activity id, copies included."""
    ids = raw(spark, data_dir, "rmm_activity_logs").where(F.col("category") == "patch").select("id")
    return number_rows(ids, [("id", False, False)], name="row_no")


def stage_patch_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the trailing three days of patch logs; snapshot and replace the table."""
    as_of = run_as_of(spark)
    return publish(spark, staged_patch_logs(spark, data_dir, as_of), PATCH_LOGS, as_of)


def stage_job_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the trailing 45 days of job logs; snapshot and replace the table."""
    as_of = run_as_of(spark)
    return publish(spark, staged_job_logs(spark, data_dir, as_of), JOB_LOGS, as_of)


def patch_events_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged patch events with device state and OS support dates, numbered by activity id."""
    as_of = run_as_of(spark)
    return mart_ops.patch_events_mart(
        staged_patch_logs(spark, data_dir, as_of),
        staged_devices(spark, data_dir, as_of),
        staged_lifecycle(spark, data_dir),
        as_of,
    )


def slowest_patch_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patch-event mart ranked by install time, longest (and unknown) first."""
    return mart_ops.slowest_patch_installs(patch_events_mart(spark, data_dir))


def failed_patch_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed patch attempt, one row per activity id."""
    return report_ops.failed_patch_installs(
        distinct_patch_rows(
            spark,
            data_dir,
            report_ops.FAILED_INSTALL_COLUMNS,
            where=F.col("patch_activity_success") == F.lit(False),
        )
    )


def patch_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed patches counted by the learned shape of their installer message."""
    return report_ops.patch_failure_causes(failed_patch_installs(spark, data_dir))


def patch_failures_by_kb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures and failing devices per knowledge-base number and error code."""
    return report_ops.patch_failures_by_kb(
        distinct_patch_rows(
            spark,
            data_dir,
            ["patch_activity_kb_id", "patch_activity_hresult", "device_uid", "patch_activity_success"],
        )
    )


def patch_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: attempts, successes, failures and median install minutes."""
    return report_ops.patch_outcomes_by_day(
        distinct_patch_rows(spark, data_dir, ["date", "install_minutes", "patch_activity_success"])
    )
