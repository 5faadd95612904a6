"""Performance monitoring of issued picks by model version, probability, edge and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineflow.functions.columns import parse_exprs
from lineflow.functions.wording import promotion_verdict
from lineflow.ml.metrics import (
    compute_classification_metrics,
    reaggregate_histogram,
    build_score_histogram,
)
from lineflow.operators.ordering import with_row_numbers
from lineflow.operators.recaps import IS_TOP

TRAILING_WINDOW_DAYS = 28

_PROP_TYPE_KEYS = ("sport", "prop_type")
_VERSION_KEYS = (*_PROP_TYPE_KEYS, "model_version")
# Number of quantiles that summarise each class's daily scores. This keeps the rank error per class
# below 1/300, and therefore the ROC-AUC error of any window below 0.007.
_NUM_QUANTILES = 160


def compute_version_metrics(picks: DataFrame) -> DataFrame:
    """Compute exact metrics for each model version on its graded picks."""
    return compute_classification_metrics(
        build_score_histogram(_filter_graded_picks(picks), _VERSION_KEYS, "model_prob"),
        _VERSION_KEYS,
    )


def compute_promotion_history(picks: DataFrame) -> DataFrame:
    """Compare each version with the best earlier one, as if every candidate had been promoted."""
    versioned_picks = _filter_graded_picks(picks).filter("model_version != 'unknown'")
    first_scored = versioned_picks.groupBy(*_VERSION_KEYS).agg(
        F.min("scored_at").alias("debut")
    )
    prior_versions_window = (
        Window.partitionBy(*_PROP_TYPE_KEYS)
        .orderBy("debut", "model_version")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        compute_version_metrics(versioned_picks)
        .filter("roc_auc IS NOT NULL")
        .selectExpr(*_VERSION_KEYS, "round(roc_auc, 9) AS roc_auc")
        .join(first_scored, list(_VERSION_KEYS))
        .withColumn("production_auc", F.max("roc_auc").over(prior_versions_window))
        .selectExpr("* EXCEPT (debut)", "roc_auc - production_auc AS auc_delta")
        .withColumn("verdict", promotion_verdict("roc_auc", "production_auc"))
    )


def compute_calibration(picks: DataFrame) -> DataFrame:
    """Compare model and market probabilities with observed hit rates in ten equal-width bins."""
    return (
        _unpivot_by_source(picks)
        .withColumn("prob_bin", F.expr("int(least(9, greatest(0, floor(10 * prob))))"))
        .groupBy(*_PROP_TYPE_KEYS, "prob_source", "prob_bin")
        .agg(
            *parse_exprs(
                "count(*) AS picks",
                "avg(double(prob)) AS avg_prob",
                "avg(int(actual_result)) AS hit_rate",
                "avg(pow(prob - int(actual_result), 2)) AS brier_score",
            )
        )
    )


def compute_edge_deciles(picks: DataFrame) -> DataFrame:
    """Compute the hit rate of graded picks per prop type and edge decile, highest edge first."""
    graded_picks = picks.filter(
        "edge IS NOT NULL AND actual_result IS NOT NULL"
    ).select(*_PROP_TYPE_KEYS, "edge", "rec_id", "pick_rank", "actual_result")
    prop_type_window = f"OVER (PARTITION BY {', '.join(_PROP_TYPE_KEYS)})"
    return (
        with_row_numbers(graded_picks, _PROP_TYPE_KEYS, [F.desc("edge"), "rec_id"])
        .withColumn("decile", F.expr("int(1 + 10 * (row_number - 1) div group_size)"))
        .groupBy(*_PROP_TYPE_KEYS, "decile")
        .agg(
            *parse_exprs(
                "count(*) AS picks",
                f"count_if({IS_TOP}) AS top_picks",
                "min(edge) AS min_edge",
                "max(edge) AS max_edge",
                "count_if(actual_result) AS hits",
            )
        )
        .selectExpr(
            "* EXCEPT (hits)",
            "hits / picks AS hit_rate",
            f"sum(hits) {prop_type_window} / sum(picks) {prop_type_window} AS type_hit_rate",
        )
    )


def compute_trailing_auc(picks: DataFrame) -> DataFrame:
    """Approximate the trailing four-week ROC-AUC of model and market per date, to within 0.01.

    Picks are aggregated into daily quantile summaries, and only those are replicated per window.
    """
    day_keys = [*_PROP_TYPE_KEYS, "game_date"]
    picks_by_source = _unpivot_by_source(picks)
    trailing_window = f"""OVER (PARTITION BY {", ".join(_PROP_TYPE_KEYS)} ORDER BY unix_date(game_date)
        RANGE {TRAILING_WINDOW_DAYS - 1} PRECEDING)"""
    counts = (
        picks_by_source.filter("prob_source = 'model'")
        .groupBy(*day_keys)
        .agg(*parse_exprs("count(*) AS n", "count_if(actual_result) AS won"))
        .selectExpr(
            *day_keys,
            f"sum(n) {trailing_window} AS picks",
            f"sum(won) {trailing_window} AS hits",
        )
    )
    quantile_levels = ", ".join(
        f"{(index + 0.5) / _NUM_QUANTILES}D" for index in range(_NUM_QUANTILES)
    )
    summaries = picks_by_source.groupBy(*day_keys, "prob_source", "actual_result").agg(
        *parse_exprs(
            f"count(*) / {_NUM_QUANTILES} AS weight",
            f"percentile_approx(double(prob), array({quantile_levels}), 10000) AS scores",
        )
    )
    weighted_scores = summaries.selectExpr(
        *day_keys,
        "prob_source",
        "explode(scores) AS score",
        "IF(actual_result, weight, 0) AS hits",
        "IF(actual_result, 0, weight) AS misses",
    )
    keys = [*day_keys, "prob_source"]
    window_end_dates = F.expr(
        f"explode(sequence(game_date, date_add(game_date, {TRAILING_WINDOW_DAYS - 1})))"
    )
    windowed_histogram = reaggregate_histogram(
        weighted_scores, keys, "score"
    ).withColumn("game_date", window_end_dates)
    aucs = (
        compute_classification_metrics(
            reaggregate_histogram(windowed_histogram, keys, "score"), keys
        )
        .groupBy(*day_keys)
        .agg(
            *parse_exprs(
                "max(IF(prob_source = 'model', roc_auc, NULL)) AS model_auc",
                "max(IF(prob_source = 'market', roc_auc, NULL)) AS market_auc",
            )
        )
    )
    return counts.join(aucs, day_keys)


def _filter_graded_picks(picks: DataFrame) -> DataFrame:
    return picks.filter("model_prob IS NOT NULL AND actual_result IS NOT NULL")


def _unpivot_by_source(picks: DataFrame) -> DataFrame:
    """Unpivot each graded pick into two rows: one with the model's ``prob``, one with the market's."""
    return (
        _filter_graded_picks(picks)
        .filter("implied_prob IS NOT NULL")
        .selectExpr(
            *_PROP_TYPE_KEYS,
            "game_date",
            "actual_result",
            "explode(map('model', model_prob, 'market', implied_prob)) AS (prob_source, prob)",
        )
    )
