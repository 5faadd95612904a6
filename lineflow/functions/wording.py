"""Display formatting for picks and model runs in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineflow.functions.columns import ColumnOrName, case_when, column

# Display names of the prop types.
PROP_LABELS = {
    "player_points": "Points",
    "player_rebounds": "Rebounds",
    "player_assists": "Assists",
    "player_threes": "3-Pointers",
    "player_threes_attempts": "3PA",
}


def format_prop_type(prop_type: ColumnOrName) -> Column:
    """Return a prop type's display name, falling back to the raw value."""
    labels = {name: F.lit(label) for name, label in PROP_LABELS.items()}
    return F.coalesce(case_when(prop_type, labels), prop_type)


def format_result(result: ColumnOrName) -> Column:
    """Format a boolean result as ``hit`` or ``miss``, or ``unknown`` if it is null."""
    result = column(result)
    return F.when(result, "hit").when(~result, "miss").otherwise("unknown")


def format_line(line: ColumnOrName) -> Column:
    """Format an over line, e.g. ``O 24.5`` or ``O 7.0``."""
    line_str = column(line).cast("decimal(10,2)").cast("string")
    return F.concat(F.lit("O "), F.regexp_replace(line_str, "0$", ""))


def format_stat(stat: ColumnOrName, result: ColumnOrName) -> Column:
    """Format a graded pick's stat as an integer; an em dash if it is ungraded or has no stat."""
    stat_str = F.when(
        column(result).isNotNull(), column(stat).cast("bigint").cast("string")
    )
    return F.coalesce(stat_str, F.lit("\N{EM DASH}"))


def format_edge(edge: ColumnOrName) -> Column:
    """Format an edge with a sign and three decimal places, or ``n/a`` if it is null."""
    sign = F.when(column(edge) < 0, "-").otherwise("+")
    magnitude = F.abs(edge).cast("decimal(10,3)").cast("string")
    return F.coalesce(F.concat(sign, magnitude), F.lit("n/a"))


def promotion_verdict(roc_auc: ColumnOrName, production_auc: ColumnOrName) -> Column:
    """Return ``baseline`` if no production AUC, ``promoted`` if higher, else ``no improvement``."""
    return (
        F.when(column(production_auc).isNull(), "baseline")
        .when(column(roc_auc) > column(production_auc), "promoted")
        .otherwise("no improvement")
    )
