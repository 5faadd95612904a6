"""Parse payload strings into typed values. Malformed input becomes null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineflow.functions.columns import ColumnOrName, column

_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_FULL_DATE_PATTERN = r"^\s*\d{4}-\d{2}-\d{2}([T ]\d.*)?\s*$"
_UTC_OFFSET_PATTERN = r":[\d.]+\s*([+-]\d{2}(:?\d{2})?)\s*$"


def is_number(text: ColumnOrName) -> Column:
    """Return whether ``text`` is numeric, rejecting values such as ``NaN`` and ``Infinity``."""
    return column(text).rlike(_NUMBER_PATTERN)


def parse_long(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer."""
    return column(text).try_cast("bigint")


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer."""
    return column(text).try_cast("int")


def parse_stat(text: ColumnOrName) -> Column:
    """Parse a counting stat, which providers may send as ``101.0``, truncating any fraction."""
    return column(text).try_cast("decimal(18,6)").try_cast("int")


def parse_double(text: ColumnOrName) -> Column:
    """Parse a floating-point number."""
    return F.when(is_number(text), column(text).try_cast("double"))


def round_to_hundredths(value: ColumnOrName) -> Column:
    """Round a price, line or stat half up to two decimal places."""
    return column(value).try_cast("decimal(10,2)")


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse a boolean, defaulting to false for null or malformed input."""
    return column(text).try_cast("boolean").eqNullSafe(True)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date, ignoring any time component."""
    text = column(text)
    return F.when(text.rlike(_FULL_DATE_PATTERN), text.try_cast("date"))


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp into a UTC ``timestamp_ntz``, assuming UTC if it has no offset."""
    text = column(text)
    source_tz = F.coalesce(
        null_if_empty(F.regexp_extract(text, _UTC_OFFSET_PATTERN, 1)), F.lit("UTC")
    )
    utc_time = F.convert_timezone(
        source_tz, F.lit("UTC"), text.try_cast("timestamp_ntz")
    )
    return F.when(text.rlike(_FULL_DATE_PATTERN), utc_time)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))
