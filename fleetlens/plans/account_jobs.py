"""Account, site and variable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import account as account_ops
from fleetlens.plans.common import ORIGIN, PRODUCT, Delivery, publish, raw, run_as_of

ACCOUNT = Delivery("stage_account", "stg_rmm_account", "account")
SITES = Delivery("stage_sites", "stg_rmm_sites", "account_sites")
VARIABLES = Delivery("stage_variables", "stg_rmm_variables", "account_site_variables")


def normalize_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account record with its nested fields flattened."""
    return account_ops.normalize_account(raw(spark, data_dir, "rmm_account"))


def normalize_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client sites with proxy settings and device counts flattened, passwords masked."""
    return account_ops.normalize_sites(raw(spark, data_dir, "rmm_sites"))


def account_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-level variables stamped with the account's uid and name."""
    return account_ops.account_variables(
        raw(spark, data_dir, "rmm_variables"), raw(spark, data_dir, "rmm_account")
    )


def site_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site variables stamped with their site's uid and name."""
    return account_ops.site_variables(
        raw(spark, data_dir, "rmm_variables"), raw(spark, data_dir, "rmm_sites")
    )


def all_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account and site variables together."""
    return account_ops.all_variables(
        raw(spark, data_dir, "rmm_variables"),
        raw(spark, data_dir, "rmm_sites"),
        raw(spark, data_dir, "rmm_account"),
    )


def stage_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the account: flatten, stamp lineage, snapshot and replace the table."""
    as_of = run_as_of(spark)
    staged = account_ops.add_lineage(normalize_account(spark, data_dir), PRODUCT, "account", ORIGIN, as_of)
    return publish(spark, staged, ACCOUNT, as_of)


def stage_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage client sites: flatten, mask, stamp lineage, snapshot and replace the table."""
    as_of = run_as_of(spark)
    staged = account_ops.add_lineage(
        normalize_sites(spark, data_dir), PRODUCT, "account_sites", ORIGIN, as_of
    )
    return publish(spark, staged, SITES, as_of)


def stage_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage account and site variables: snapshot and replace the table."""
    as_of = run_as_of(spark)
    staged = account_ops.add_lineage(
        all_variables(spark, data_dir), PRODUCT, "account_site_variables", ORIGIN, as_of
    )
    return publish(spark, staged, VARIABLES, as_of)
