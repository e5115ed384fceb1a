"""Readers for landed vendor documents and writers for snapshots and tables."""

from fleetlens.sources.jdbc import read_sql_table, replace_sql_table
from fleetlens.sources.landed import (
    read_asset_csv,
    read_json_records,
    read_landed_json,
    read_pages,
    read_product_list,
    read_table,
)
from fleetlens.sources.merge import read_merged, upsert_by_key
from fleetlens.sources.sinks import (
    bag_fingerprint,
    publish_snapshot_and_table,
    read_snapshot,
    replace_table,
    snapshot_path,
    write_snapshot,
)

__all__ = [
    "bag_fingerprint",
    "publish_snapshot_and_table",
    "read_asset_csv",
    "read_json_records",
    "read_landed_json",
    "read_merged",
    "read_pages",
    "read_product_list",
    "read_snapshot",
    "read_sql_table",
    "read_table",
    "replace_sql_table",
    "replace_table",
    "snapshot_path",
    "upsert_by_key",
    "write_snapshot",
]
