"""Null-safe Column expressions used across the operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, VariantType

# Epoch bounds of the instants a timestamp can hold: 0001-01-01 (inclusive) to
# 10000-01-01 (exclusive), in UTC.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300800000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_of_literal(as_of: dt.datetime) -> Column:
    """The run instant as a zone-less UTC timestamp literal, in whole seconds."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def instant_literal(instant: dt.datetime) -> Column:
    """A zone-less UTC timestamp literal that keeps fractions of a second."""
    return F.lit(instant.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_of_date_literal(as_of: dt.datetime) -> Column:
    """The UTC calendar date of the run instant."""
    return F.lit(as_of.strftime("%Y-%m-%d")).cast("date")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_ts(c: Column | str) -> Column:
    """Epoch milliseconds to a zone-less UTC timestamp; out-of-range gives NULL."""
    c = _col(c)
    valid = (c >= F.lit(MIN_EPOCH_MS)) & (c < F.lit(MAX_EPOCH_MS))
    return F.when(valid, F.timestamp_add("MILLISECOND", c, _epoch_ntz()))


def epoch_seconds_to_ts(c: Column | str) -> Column:
    """Fractional epoch seconds to a UTC timestamp, rounded to the millisecond."""
    c = _col(c)
    valid = (c >= F.lit(MIN_EPOCH_MS / 1000.0)) & (c < F.lit(MAX_EPOCH_MS / 1000.0))
    millis = F.round(c * F.lit(1000.0)).cast("long")
    return F.when(valid, F.timestamp_add("MILLISECOND", millis, _epoch_ntz()))


def ts_to_epoch_millis(c: Column | str) -> Column:
    """A zone-less UTC timestamp back to epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), _col(c))


def iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text as a date; any other text or NULL gives NULL."""
    c = _col(c)
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(c, "yyyy-MM-dd")
    )


def json_object(text: Column, schema, exact_text: bool = False) -> Column:
    """Parse text that holds one JSON object and nothing else; other text gives NULL fields.

    With ``exact_text`` a field declared as text is NULL unless its value is a JSON
    string; otherwise numbers and other values are given as they are written.
    """
    fields = _as_struct(schema)
    # As the only element of an array, an object with anything behind it is refused.
    array = F.concat(F.lit("["), text, F.lit("]"))
    parsed = F.from_json(array, ArrayType(fields))
    if exact_text:
        # Few rows have another value under such a key; only they are read by JSON type.
        # The value is looked at before the key: that rules out nearly all places at once.
        keys = "|".join(
            f'(?<="{re.escape(f.name)}")' for f in fields if isinstance(f.dataType, StringType)
        )
        other_value = text.rlike(rf'"(?=\s*+:\s*+[^"n])(?:{keys})')
        parsed = F.when(other_value, _by_json_type(array, fields)).otherwise(parsed)
    # Named inside a one-element array, the parsed value is worked out once.
    only = F.transform(F.array(parsed), lambda p: F.when(F.size(p) == 1, F.get(p, F.lit(0))))
    return F.get(only, F.lit(0))


def is_json_object(text: Column) -> Column:
    """Whether a text is one valid JSON object and nothing else; NULL counts as one."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # As the only element of an array, an object with anything behind it is refused.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<_: string>>", strict)
    return text.isNull() | F.coalesce((F.size(parsed) == 1) & F.get(parsed, F.lit(0)).isNotNull(), F.lit(False))


def _by_json_type(array: Column, fields: StructType) -> Column:
    """Parse an array of objects; text fields keep JSON strings only."""
    text = {f.name for f in fields if isinstance(f.dataType, StringType)}
    typed = [StructField(f.name, VariantType() if f.name in text else f.dataType) for f in fields]

    def field(row: Column, name: str) -> Column:
        value = row[name]
        if name in text:
            value = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        return value.alias(name)

    return F.transform(
        F.from_json(array, ArrayType(StructType(typed))),
        lambda row: F.struct(*[field(row, f.name) for f in fields]),
    )


def _as_struct(schema) -> StructType:
    """A schema given as DDL text or as a struct."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


# A word boundary where word characters are ASCII letters, digits and '_'
# (Java's own \b also counts non-ASCII letters as word characters).
ASCII_WORD_BOUNDARY = (
    r"(?:(?<=[A-Za-z0-9_])(?![A-Za-z0-9_])|(?<![A-Za-z0-9_])(?=[A-Za-z0-9_]))"
)


def ascii_word_boundaries(pattern: str) -> str:
    """The pattern with each ``\b`` read over ASCII word characters."""
    return pattern.replace(r"\b", ASCII_WORD_BOUNDARY)


# The ASCII white-space characters matched by \s.
WHITESPACE = " \t\n\r\f\u000b"


def trim_whitespace(c: Column | str) -> Column:
    """Trim every ASCII white-space character (not only spaces) at both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL; other values pass unchanged."""
    return F.nullif(_col(c), F.lit(""))


def extract_group(
    c: Column | str, pattern: str, group: int = 1, may_be_empty: bool = False
) -> Column:
    """Group ``group`` of the leftmost match of ``pattern``; no match gives NULL.

    ``regexp_extract`` returns '' on no match. When the group cannot capture
    '' (``may_be_empty=False``), '' therefore means no match. Otherwise the
    first element of all matches is taken, which is NULL when there is none
    and keeps a real empty capture. Either way the text is scanned once.
    ``(?d)`` makes ``.`` stop only at LF, the dot of the rules' original
    dialect.
    """
    c = _col(c)
    pattern = "(?d)" + pattern
    if not may_be_empty:
        return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))
    return F.try_element_at(F.regexp_extract_all(c, F.lit(pattern), F.lit(group)), F.lit(1))


def null_sentinels(
    df: DataFrame, values: list[str], subset: list[str] | None = None
) -> DataFrame:
    """Replace whole string cells equal to one of ``values`` with NULL.

    Matching is exact and case-sensitive: with ``values=['null']`` the text
    'NULL' is kept. Only top-level string columns are touched.
    """
    names = subset or [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    ]
    if not names:
        return df
    return df.na.replace(list(values), None, subset=names)


def ordinal_suffix(day: Column) -> Column:
    """English ordinal suffix of a day of the month (1st, 2nd, 3rd, 4th...)."""
    return (
        F.when(day.isin(1, 21, 31), F.lit("st"))
        .when(day.isin(2, 22), F.lit("nd"))
        .when(day.isin(3, 23), F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def date_text_long(c: Column | str) -> Column:
    """A date written like 'March 2nd, 2024'; NULL stays NULL."""
    c = _col(c)
    day = F.dayofmonth(c)
    return F.when(
        c.isNotNull(),
        F.concat(
            F.date_format(c, "MMMM"),
            F.lit(" "),
            day.cast("string"),
            ordinal_suffix(day),
            F.lit(", "),
            F.date_format(c, "yyyy"),
        ),
    )
