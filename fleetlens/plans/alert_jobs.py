"""Alert jobs: normalize both feeds, the resolved look-back, facets, labels and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import alerts as alert_ops
from fleetlens.operators import reports as report_ops
from fleetlens.operators.account import add_lineage
from fleetlens.plans.common import ORIGIN, PRODUCT, Delivery, publish, raw, run_as_of

ALERTS = Delivery("stage_alerts", "stg_rmm_alerts", "alerts")

# DuckDB reference for response_actions_json; its JSON text differs in spacing,
# so it is compared as parsed JSON rather than as text.
RESPONSE_ACTIONS_JSON_SQL = """
SELECT alertUid AS alert_uid, feed, page_no, page_pos,
       CASE WHEN responseActions IS NULL
            THEN '[{"action_time": 0, "action_type": null, "description": null, '
                 || '"action_reference": null, "action_reference_int": null}]'
            ELSE CAST(to_json(responseActions) AS VARCHAR) END AS response_actions_json
FROM rmm_alerts
"""


def _key() -> list:
    """The alert row key under its staged names."""
    return [F.col("alertUid").alias("alert_uid"), F.col("feed"), F.col("page_no"), F.col("page_pos")]


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "rmm_alerts")


def normalize_open_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-feed alerts as typed columns."""
    return alert_ops.normalize_alerts(_alerts(spark, data_dir), "open")


def normalize_resolved_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved-feed alerts as typed columns."""
    return alert_ops.normalize_alerts(_alerts(spark, data_dir), "resolved")


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and resolved alerts, each normalized, as one bag aligned by column name."""
    alerts = _alerts(spark, data_dir)
    return alert_ops.normalize_alerts(alerts, "open").unionByName(
        alert_ops.normalize_alerts(alerts, "resolved"), allowMissingColumns=True
    )


def resolved_alert_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent pages of the resolved feed (7-day look-back, 5 days effective)."""
    return alert_ops.resolved_alert_lookback(
        normalize_resolved_alerts(spark, data_dir), run_as_of(spark)
    )


def response_actions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert's response actions as JSON text."""
    return _alerts(spark, data_dir).select(
        *_key(), alert_ops.response_actions_json(F.col("responseActions")).alias("response_actions_json")
    )


def alert_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolver and auto-resolve defaults with UTC times."""
    return alert_ops.alert_defaults(alert_ops.normalize_alerts(_alerts(spark, data_dir)))


def flatten_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column per known context key."""
    normalized = alert_ops.normalize_alerts(_alerts(spark, data_dir))
    flat = alert_ops.flatten_alert_context(normalized.select(*alert_ops.ALERT_KEY, "alert_context"))
    return flat


def summarize_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class summary of each alert's context."""
    parsed = alert_ops.with_parsed_context(_alerts(spark, data_dir), "alertContext")
    summary = alert_ops.summary_from(F.col(alert_ops.PARSED), F.col(alert_ops.SAMPLES))
    return parsed.select(*_key(), *[v.alias(k) for k, v in summary.items()])


def classify_alert_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first matching of the eleven labelling rules for each alert."""
    labelled = alert_ops.classify_alerts(_alerts(spark, data_dir), "alertContext")
    return labelled.select(*_key(), "alert_class", "alert_label")


def alert_status_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable status text of script alerts."""
    parsed = alert_ops.with_parsed_context(_alerts(spark, data_dir), "alertContext")
    text = alert_ops.status_text_from(F.col(alert_ops.PARSED), F.col(alert_ops.SAMPLES))
    return parsed.select(*_key(), text.alias("status_text"))


def truncate_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnostics on one line, at most 500 characters."""
    return _alerts(spark, data_dir).select(
        *_key(), alert_ops.truncate_diagnostics(F.col("diagnostics")).alias("diagnostics")
    )


def expand_alert_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source fields and monitor flags of each alert."""
    return alert_ops.expand_alert_info(_alerts(spark, data_dir))


def combine_alert_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert facet side by side, one row per alert row of both feeds."""
    return alert_ops.combine_alert_facets(alert_ops.normalize_alerts(_alerts(spark, data_dir)))


def stage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage open alerts and the resolved look-back; snapshot and replace the table."""
    as_of = run_as_of(spark)
    staged = alert_ops.stage_alerts(_alerts(spark, data_dir), as_of)
    staged = add_lineage(staged, PRODUCT, "alerts", ORIGIN, as_of)
    return publish(spark, staged, ALERTS, as_of)


def alert_labels_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alerts per client and label."""
    labelled = alert_ops.classify_alerts(_alerts(spark, data_dir), "alertContext").select(
        F.col("alertUid").alias("alert_uid"),
        F.col("alertSourceInfo")["siteName"].alias("client"),
        "alert_label",
    )
    return report_ops.alert_labels_by_client(labelled)


def alerts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, feed and priority: distinct alerts and muted alerts."""
    return report_ops.alerts_by_day(alert_ops.normalize_alerts(_alerts(spark, data_dir)))
