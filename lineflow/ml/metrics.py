"""Exact classification metrics from score histograms.

Probabilities have a fixed number of decimals, so a histogram has a bounded number of rows per
group, and ranking never has to sort the individual picks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineflow.functions.columns import parse_exprs


def build_score_histogram(
    df: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Count ``hits`` and ``misses`` per ``keys`` and distinct score. Ungraded rows count as neither."""
    is_hit = F.col("actual_result").cast("boolean")
    return df.groupBy(*keys, F.col(score_col).cast("double").alias("score")).agg(
        F.count_if(is_hit).alias("hits"), F.count_if(~is_hit).alias("misses")
    )


def reaggregate_histogram(
    histogram: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Sum a histogram's counts by different ``keys`` or a different score column."""
    return histogram.groupBy(*keys, F.col(score_col).alias("score")).agg(
        *parse_exprs("sum(hits) AS hits", "sum(misses) AS misses")
    )


def compute_classification_metrics(
    histogram: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ROC-AUC, accuracy, precision, recall and Brier score. A score >= 0.5 predicts a hit.

    ROC-AUC and Brier score are null unless there are both hits and misses.
    """
    cumulative_misses = F.sum("misses").over(Window.partitionBy(*keys).orderBy("score"))
    totals = (
        histogram.withColumn("outranked", cumulative_misses - F.col("misses") / 2)
        .groupBy(*keys)
        .agg(
            *parse_exprs(
                "sum(hits * outranked) AS pairs_in_order",
                "sum(IF(score >= 0.5, hits, 0)) AS called_hits",
                "sum(IF(score >= 0.5, misses, 0)) AS called_misses",
                "sum(hits * pow(1 - score, 2) + misses * pow(score, 2)) AS squared_error",
                "sum(hits) AS hits",
                "sum(misses) AS misses",
            )
        )
    )
    return totals.selectExpr(
        *keys,
        "hits + misses AS picks",
        "hits",
        "try_divide(pairs_in_order, double(hits) * misses) AS roc_auc",
        "try_divide(called_hits + misses - called_misses, hits + misses) AS accuracy",
        "nvl(try_divide(called_hits, called_hits + called_misses), 0) AS precision_score",
        "nvl(try_divide(called_hits, hits), 0) AS recall_score",
        "IF(least(hits, misses) > 0, squared_error / (hits + misses), NULL) AS brier_score",
    )
