"""Physical-plan checks: no Python in the plans, broadcasts where bounded, pushdown."""

from __future__ import annotations

import pytest

from fleetlens.plans import common
from registry import jobs

PLAN_JOBS = [
    "device_lifecycle_mart",
    "patch_events_mart",
    "flatten_job_details",
    "combine_alert_facets",
    "classify_alert_source",
    "patch_outcomes_by_day",
    "eol_devices_by_client",
    "lifecycle_advisory",
    "all_variables",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_in_plans(spark, data_root, name):
    plan = _plan(jobs()[name](spark, f"{data_root}/sf0.01"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_device_mart_broadcasts_the_lifecycle(spark, data_root):
    plan = _plan(jobs()["device_lifecycle_mart"](spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_patch_staging_pushes_window_to_scan_and_parses_once(spark, data_root):
    df = common.staged_patch_logs(spark, f"{data_root}/sf0.01", common.run_as_of(spark))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(category), IsNotNull(date), EqualTo(category,patch)" in plan
    # Rows that hold a text key's value in another type are parsed by a branch of their own,
    # so each row is still parsed once.
    assert plan.count("from_json(") == 2
    assert "THEN transform(from_json(" in plan and "ELSE from_json(" in plan
    assert "Exchange" not in plan


def test_device_views_prune_the_scan(spark, data_root):
    df = jobs()["server_flag"](spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "udf" not in read_schema and "operatingSystem" not in read_schema


def test_patch_mart_without_device_broadcast_matches_reference(spark, data_root, monkeypatch):
    import oracle
    from fleetlens.operators import marts

    monkeypatch.setattr(marts, "DEVICE_BROADCAST_ROWS", 10)
    monkeypatch.setattr(marts, "HOT_DEVICE_ROWS", 2)
    data_dir = f"{data_root}/sf0.01"
    as_of = common.run_as_of(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = marts._patch_event_rows(
            common.staged_patch_logs(spark, data_dir, as_of),
            common.staged_devices(spark, data_dir, as_of),
            common.staged_lifecycle(spark, data_dir),
            as_of,
        )
        plan = _plan(rows)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        got = oracle.spark_rows(jobs()["patch_events_mart"](spark, data_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = oracle.duck_rows(oracle.duck(data_dir), oracle.reference_sql("patch_events_mart"))
    assert not oracle.bag_diff(got, want)


@pytest.mark.parametrize("name", ["classify_alert_source", "combine_alert_facets", "summarize_alert_context"])
def test_alert_context_is_parsed_once_per_row(spark, data_root, name):
    plan = _plan(jobs()[name](spark, f"{data_root}/sf0.01"))
    # One parse of the context, plus at most one of its samples object.
    assert plan.count("from_json(") <= 2


def test_large_numbering_has_no_single_partition_window_over_rows(spark, data_root):
    from fleetlens.operators.distributed import number_rows

    logs = spark.read.parquet(f"{data_root}/sf0.01/rmm_activity_logs.parquet").select("id")
    numbered = number_rows(logs, [("id", False, False)], rows_per_range=500)
    plan = _plan(numbered)
    # Rows are numbered in windows partitioned by their range; the only
    # unpartitioned window runs over one row per range.
    assert "hashpartitioning(_range" in plan
    assert numbered.count() == logs.count()
    assert sorted(r.row_no for r in numbered.collect()) == list(range(1, logs.count() + 1))


@pytest.mark.parametrize(
    "name",
    ["combine_alert_facets", "normalize_activity_logs", "stage_devices", "patch_outcomes_by_day", "advisory_candidates"],
)
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    import oracle

    data_dir = f"{data_root}/sf0.001"
    in_utc = oracle.spark_rows(jobs()[name](spark, data_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = oracle.spark_rows(jobs()[name](spark, data_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert not oracle.bag_diff(elsewhere, in_utc)
