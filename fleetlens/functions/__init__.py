"""Column-expression helpers shared by the operators."""

from fleetlens.functions.expressions import (
    as_of_date_literal,
    as_of_literal,
    blank_to_null,
    date_text_long,
    epoch_millis_to_ts,
    epoch_seconds_to_ts,
    extract_group,
    iso_date,
    null_sentinels,
    ts_to_epoch_millis,
)

__all__ = [
    "as_of_date_literal",
    "as_of_literal",
    "blank_to_null",
    "date_text_long",
    "epoch_millis_to_ts",
    "epoch_seconds_to_ts",
    "extract_group",
    "iso_date",
    "null_sentinels",
    "ts_to_epoch_millis",
]
