"""Typed conversions used by staging: strict and safe timestamps, exact decimals, integers.

All are built-in column expressions, so they stay inside whole-stage codegen.
A strict conversion raises a Spark error naming the column and the offending
text; a safe one gives NULL. The ``is_*`` predicates say whether a non-NULL text
converts, and are shared by the staging models and the conversion-error report,
so both judge values by the same rule.

Text rules:

* timestamp: ``year-month-day hour:minute:second`` with numeric fields, which may
  lack leading zeros; runs of white space count as one and outer white space is
  ignored; it must be a real calendar time with seconds 0-59; read as UTC.
* decimal: optional sign, digits with an optional point, optional exponent;
  rounded half away from zero to 9 places into ``decimal(38,9)``.
* integer: optional sign and ASCII digits, into a 64-bit ``bigint``.

The ``*_sql`` helpers give the same rules as DuckDB SQL text, used by the
reference queries that test the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(38,9)"

# Shape of a timestamp once white space is collapsed: 4-digit year, then 1-2 digit fields.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
TIMESTAMP_PATTERN = "yyyy-M-d H:m:s"
# Number text: optional sign, digits with optional point (or a leading point), optional exponent.
DECIMAL_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
# Calendar date text: year-month-day.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(c: Column | str) -> Column:
    """Collapse runs of white space to one space and drop outer spaces."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def _try_timestamp(c: Column | str) -> Column:
    text = timestamp_text(c)
    return F.when(text.rlike(TIMESTAMP_SHAPE),
                  F.try_to_timestamp(text, F.lit(TIMESTAMP_PATTERN)))


def is_timestamp_text(c: Column | str) -> Column:
    """True when a non-NULL text is a valid timestamp under the rules above."""
    return _try_timestamp(c).isNotNull()


def parse_timestamp_safe(c: Column | str) -> Column:
    """Timestamp, or NULL when the text is not a valid timestamp."""
    return _try_timestamp(c)


def _strict(c: Column, parsed: Column, label: str) -> Column:
    return (F.when(c.isNull(), F.lit(None))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"conversion error in {label}: '"), c, F.lit("'")))))


def parse_timestamp_strict(c: Column | str, label: str = "timestamp") -> Column:
    """Timestamp; any non-NULL text that does not parse fails the query."""
    col = _col(c)
    return _strict(col, _try_timestamp(col), label).cast("timestamp")


def _try_decimal(c: Column | str) -> Column:
    col = _col(c)
    return F.when(col.rlike(DECIMAL_SHAPE), col.try_cast(DECIMAL_TYPE))


def is_decimal_text(c: Column | str) -> Column:
    """True when a non-NULL text is number text that fits decimal(38,9)."""
    return _try_decimal(c).isNotNull()


def to_decimal_strict(c: Column | str, label: str = "decimal") -> Column:
    """Exact decimal(38,9), rounded half away from zero; bad text fails the query."""
    col = _col(c)
    return _strict(col, _try_decimal(col), label).cast(DECIMAL_TYPE)


def _try_long(c: Column | str) -> Column:
    col = _col(c)
    return F.when(col.rlike(INTEGER_SHAPE), col.try_cast("bigint"))


def is_integer_text(c: Column | str) -> Column:
    """True when a non-NULL text is integer text that fits a bigint."""
    return _try_long(c).isNotNull()


def to_long_strict(c: Column | str, label: str = "integer") -> Column:
    """bigint from integer text; text such as ``3.0`` or ``12f`` fails the query."""
    col = _col(c)
    return _strict(col, _try_long(col), label).cast("bigint")


def parse_date_safe(c: Column | str) -> Column:
    """Calendar date from ``year-month-day`` text, or NULL."""
    col = F.trim(_col(c))
    return F.when(col.rlike(DATE_SHAPE), F.try_to_timestamp(col, F.lit("yyyy-M-d"))).cast("date")


# --- the same rules as DuckDB SQL text ---------------------------------------------

def timestamp_text_sql(x: str) -> str:
    return rf"trim(regexp_replace({x}, '\s+', ' ', 'g'))"


def parse_timestamp_safe_sql(x: str) -> str:
    t = timestamp_text_sql(x)
    return (f"(case when regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} "
            f"[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
            f"then try_strptime({t}, '%Y-%m-%d %H:%M:%S') end)")


def parse_timestamp_strict_sql(x: str) -> str:
    safe = parse_timestamp_safe_sql(x)
    return (f"(case when {x} is null then null when {safe} is not null then {safe} "
            f"else error('conversion error: ' || {x}) end)")


def to_decimal_strict_sql(x: str) -> str:
    return (f"(case when {x} is null then null "
            f"when regexp_full_match({x}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"then cast({x} as decimal(38,9)) else error('conversion error: ' || {x}) end)")


def to_long_strict_sql(x: str) -> str:
    return (f"(case when {x} is null then null when regexp_full_match({x}, '[+-]?[0-9]+') "
            f"then cast({x} as bigint) else error('conversion error: ' || {x}) end)")
