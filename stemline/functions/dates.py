"""Parse spreadsheet serial dates (stored as strings in the registry) and compute durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Serial dates count days since 1899-12-30. These are 1970-01-01 and 2099-12-31.
UNIX_EPOCH_DAY = 25_569
MAX_PLAUSIBLE_DAY = 73_050

MAX_SERIAL = 90_000_000
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Stricter than Spark's cast, which also accepts ' 12', '12d' and 'NaN'.
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _number_in_range_sql(column: str, lower_bound: float, upper_bound: float) -> str:
    """Build SQL that parses a string column as a double in [lower_bound, upper_bound), or null."""
    number_sql = f"try_cast({column} AS double)"
    is_valid_sql = f"{number_sql} >= {lower_bound} AND {number_sql} < {upper_bound} AND {column} RLIKE r'{_DECIMAL_PATTERN}'"
    return f"if({is_valid_sql}, {number_sql}, NULL)"


def serial_day(column: str = "creation_date") -> Column:
    """Truncate a serial date to whole days, returning 0 for non-numeric or out-of-range values."""
    number_sql = f"nullif({_number_in_range_sql(column, -MAX_SERIAL, MAX_SERIAL)}, {-MAX_SERIAL})"
    return F.expr(f"coalesce(bigint({number_sql}), 0)")


def commit_unix(column: str = "creation_date") -> Column:
    """Convert a serial date to Unix seconds at midnight UTC. Invalid dates map to 1899-12-30."""
    return (serial_day(column) - UNIX_EPOCH_DAY) * SECONDS_PER_DAY


def plausible_serial(column: str = "creation_date") -> Column:
    """Parse a serial date, keeping its fractional part; null unless in the years 1970 to 2099."""
    return F.expr(_number_in_range_sql(column, UNIX_EPOCH_DAY, MAX_PLAUSIBLE_DAY + 1))


def plausible_day(column: str = "creation_date") -> Column:
    """Truncate a serial date to whole days; null unless in the years 1970 to 2099."""
    return plausible_serial(column).cast("bigint")


def created_on(column: str = "creation_date") -> Column:
    """Convert a serial date to a calendar date; null unless in the years 1970 to 2099."""
    return F.date_from_unix_date((plausible_day(column) - UNIX_EPOCH_DAY).cast("int"))


def _floor_div(value: str, divisor: int) -> str:
    return f"(({value}) - pmod({value}, {divisor})) div {divisor}"


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days_sql = _floor_div(f"unix_micros({timestamp})", MICROS_PER_DAY)
    return F.expr(f"date_from_unix_date(int({epoch_days_sql}))")


def micros_between(start: str, end: str) -> Column:
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def seconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in seconds, rounded toward negative infinity."""
    return F.expr(
        _floor_div(f"unix_micros({end}) - unix_micros({start})", MICROS_PER_SECOND)
    )
