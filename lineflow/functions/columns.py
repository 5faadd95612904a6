"""General-purpose helpers for column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# All ASCII whitespace characters.
_WHITESPACE = " \t\n\v\f\r\x1c\x1d\x1e\x1f"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def parse_exprs(*expressions: str) -> list[Column]:
    """Parse each SQL expression into a Column."""
    return [F.expr(expression) for expression in expressions]


def case_when(selector: ColumnOrName, cases: Mapping[str, ColumnOrName]) -> Column:
    """Build a CASE expression that maps ``selector`` through ``cases``; null if no key matches."""
    selector = column(selector)
    (key, value), *remaining_cases = cases.items()
    case_expr = F.when(selector == key, column(value))
    for key, value in remaining_cases:
        case_expr = case_expr.when(selector == key, column(value))
    return case_expr


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(_WHITESPACE))


def within(value: ColumnOrName, start: object | None, end: object | None) -> Column:
    """Return whether ``value`` is in an inclusive range. Either bound may be None."""
    if start is not None and end is not None and start > end:
        raise ValueError(f"The range starts at {start}, after its end at {end}")
    condition = F.lit(True) if start is None else column(value) >= start
    return condition if end is None else condition & (column(value) <= end)
