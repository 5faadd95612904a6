"""Column expressions for implied probability, bet outcomes and opening and closing snapshots."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineflow.functions.columns import ColumnOrName, column


def implied_probability(price: ColumnOrName, numeric_type: str = "double") -> Column:
    """Convert American odds to an implied (break-even) probability; null for an invalid price.

    Pass a decimal type as ``numeric_type`` when the result must be rounded exactly.
    """
    price = column(price).try_cast(numeric_type)
    abs_price = F.abs(price)
    return F.when(price > 0, 100).otherwise(abs_price) / (abs_price + 100)


def is_over_hit(stat: ColumnOrName, line: ColumnOrName) -> Column:
    """Return whether an over bet won. A push (stat equal to the line) counts as a miss."""
    return column(stat) > column(line)


def opening_snapshot(id_col: str, *fields: str) -> Column:
    """Aggregate a series to its first snapshot, as a struct with ``fields`` and ``last_update``."""
    return F.min(_sortable_snapshot(id_col, fields))


def closing_snapshot(id_col: str, *fields: str, where: Column | None = None) -> Column:
    """Aggregate to the last snapshot matching ``where``, with ``fields`` and ``last_update``."""
    snapshot = _sortable_snapshot(id_col, fields)
    return F.max(snapshot if where is None else F.when(where, snapshot))


def _sortable_snapshot(id_col: str, fields: tuple[str, ...]) -> Column:
    """Build a struct that sorts by the bookmaker's update time (nulls last), then by id."""
    return F.struct(
        F.isnull("last_update").alias("undated"), "last_update", id_col, *fields
    )
