"""Account, sites, variables, hardware assets and lineage stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.distributed import broadcast_if_small

MASKED_PASSWORD = "*****"

LINEAGE_COLUMNS = [
    "_SOURCE_PRODUCT",
    "_SOURCE_SUBJECT",
    "_SOURCE_ORIGIN",
    "_UTC_EXTRACTION_DATETIME",
]


def lineage(product: str, subject: str, origin: str, as_of: dt.datetime) -> dict[str, Column]:
    """The four lineage columns stamped on every staged row."""
    return {
        "_SOURCE_PRODUCT": F.lit(product),
        "_SOURCE_SUBJECT": F.lit(subject),
        "_SOURCE_ORIGIN": F.lit(origin),
        "_UTC_EXTRACTION_DATETIME": F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")),
    }


def add_lineage(df: DataFrame, product: str, subject: str, origin: str, as_of: dt.datetime) -> DataFrame:
    """Append the lineage columns."""
    return df.withColumns(lineage(product, subject, origin, as_of))


def normalize_account(raw: DataFrame) -> DataFrame:
    """Flatten the account's descriptor and device counts."""
    desc = F.col("descriptor")
    status = F.col("devicesStatus")
    return raw.select(
        "id",
        "uid",
        "name",
        "currency",
        desc["bilingEmail"].alias("billing_email"),
        desc["deviceLimit"].alias("device_limit"),
        desc["timeZone"].alias("time_zone"),
        status["numberOfDevices"].alias("number_of_devices"),
        status["numberOfOnlineDevices"].alias("number_of_online_devices"),
        status["numberOfOfflineDevices"].alias("number_of_offline_devices"),
        status["numberOfOnDemandDevices"].alias("number_of_on_demand_devices"),
        status["numberOfManagedDevices"].alias("number_of_managed_devices"),
    )


def mask_password(password: Column) -> Column:
    """'*****' for a non-empty password, else NULL: no real password leaves staging."""
    return F.when(F.length(password) > 0, F.lit(MASKED_PASSWORD))


def normalize_sites(raw: DataFrame) -> DataFrame:
    """Flatten proxy settings and device counts; mask the proxy password."""
    proxy = F.col("proxySettings")
    status = F.col("devicesStatus")
    return raw.select(
        "id",
        "uid",
        F.col("accountUid").alias("account_uid"),
        "name",
        "description",
        "notes",
        F.col("onDemand").alias("on_demand"),
        F.col("splashtopAutoInstall").alias("splashtop_auto_install"),
        proxy["host"].alias("proxy_settings_host"),
        mask_password(proxy["password"]).alias("proxy_settings_password"),
        proxy["type"].alias("proxy_settings_type"),
        proxy["port"].alias("proxy_settings_port"),
        proxy["username"].alias("proxy_settings_username"),
        status["numberOfDevices"].alias("num_of_total_devices"),
        status["numberOfOnlineDevices"].alias("number_of_online_devices"),
        status["numberOfOfflineDevices"].alias("number_of_offline_devices"),
        F.col("autotaskCompanyName").alias("autotask_company_name"),
        F.col("autotaskCompanyId").alias("autotask_company_id"),
        F.col("portalUrl").alias("portal_url"),
    )


def account_variables(variables: DataFrame, account: DataFrame) -> DataFrame:
    """Account-level variables (no site) stamped with the account's uid and name.

    The account document is a single record, so its uid and name enter as scalar
    subqueries: no join, and a second account row fails the job instead of
    silently multiplying variables. Values are never hidden, even when
    ``masked`` is true.
    """
    account_uid = account.select("uid").scalar()
    account_name = account.select("name").scalar()
    account_level = variables.where(F.col("siteUid").isNull())
    return account_level.select(
        "id",
        "name",
        "value",
        "masked",
        account_uid.alias("site_uid"),
        account_name.alias("site_name"),
    )


def site_variables(variables: DataFrame, sites: DataFrame) -> DataFrame:
    """Site variables with their site's uid and name; unknown sites give no rows."""
    site = sites.select(F.col("uid").alias("siteUid"), F.col("name").alias("site_name"))
    joined = variables.where(F.col("siteUid").isNotNull()).join(
        broadcast_if_small(site), "siteUid", "inner"
    )
    return joined.select("id", "name", "value", "masked", F.col("siteUid").alias("site_uid"), "site_name")


def all_variables(variables: DataFrame, sites: DataFrame, account: DataFrame) -> DataFrame:
    """Bag union of account-level and site variables."""
    return account_variables(variables, account).unionByName(site_variables(variables, sites))


def normalize_assets(assets: DataFrame) -> DataFrame:
    """The current asset table names ``uid`` as ``id``; other names stay as exported."""
    return assets.withColumnRenamed("uid", "id") if "uid" in assets.columns else assets
