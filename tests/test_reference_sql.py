"""Every query that has reference SQL returns the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest

import oracle
from registry import jobs

NAMES = sorted(p.stem for p in oracle.SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job = jobs()[name]
    con = oracle.duck(data_dir)
    got = oracle.spark_rows(job(spark, data_dir))
    want = oracle.duck_rows(con, oracle.reference_sql(name))
    diff = oracle.bag_diff(got, want)
    assert not diff, diff


def test_every_reference_sql_has_a_job():
    missing = [n for n in NAMES if n not in jobs()]
    assert not missing


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_response_actions_json_matches_as_parsed_json(spark, data_root, folder):
    from fleetlens.plans import alert_jobs

    data_dir = f"{data_root}/{folder}"
    got = [
        (*r[:4], oracle.json_norm(r[4]))
        for r in oracle.spark_rows(alert_jobs.response_actions_json(spark, data_dir))
    ]
    want = [
        (*r[:4], oracle.json_norm(r[4]))
        for r in oracle.duck_rows(oracle.duck(data_dir), alert_jobs.RESPONSE_ACTIONS_JSON_SQL)
    ]
    diff = oracle.bag_diff(got, want)
    assert not diff, diff
