"""Every job gives the same rows from the JSON landing as from the Parquet landing."""

from __future__ import annotations

import pytest

import oracle
from json_landing import land_as_json
from registry import jobs

JOBS = [
    "stage_devices",
    "device_lifecycle_mart",
    "patch_events_mart",
    "flatten_job_details",
    "combine_alert_facets",
    "resolved_alert_lookback",
    "all_variables",
    "normalize_account",
    "normalize_sites",
    "stage_lifecycle",
    "lifecycle_advisory",
    "product_catalog",
    "eol_devices_by_client",
    "patch_log_stream",
    "alert_stream_classify",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landings(request, spark, data_root, tmp_path_factory):
    source = f"{data_root}/{request.param}"
    target = str(tmp_path_factory.mktemp("landing") / "json")
    land_as_json(spark, source, target)
    return source, target


@pytest.mark.parametrize("name", JOBS)
def test_json_landing_matches_parquet_landing(spark, landings, name):
    source, json_dir = landings
    job = jobs()[name]
    from_parquet = oracle.spark_rows(job(spark, source))
    spark.conf.set("spark.fleetlens.landingFormat", "json")
    try:
        from_json = oracle.spark_rows(job(spark, json_dir))
    finally:
        spark.conf.unset("spark.fleetlens.landingFormat")
    diff = oracle.bag_diff(from_json, from_parquet)
    assert not diff, diff
