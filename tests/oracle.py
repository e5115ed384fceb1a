"""Compare a Spark result with DuckDB reference SQL as bags of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "fleetlens" / "plans" / "sql"

TABLES = [
    "rmm_account",
    "rmm_sites",
    "rmm_variables",
    "rmm_devices",
    "rmm_alerts",
    "rmm_activity_logs",
    "eol_windows",
    "support_feed",
    "eol_products",
    "asset_export",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per landed table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def json_norm(text):
    """Parsed JSON for comparing JSON text regardless of spacing and key order."""
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True)


def bag_diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """'' when both bags are equal, else a short description of the difference."""
    a, b = Counter(left), Counter(right)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"{len(left)} vs {len(right)} rows; only in first: {only_a}; only in second: {only_b}"
    )


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
