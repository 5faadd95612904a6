"""Model registry: tracks model versions and which of them are in production.

A version is a saved Spark ML pipeline under the warehouse's ``models`` folder, and a row of
``model_runs`` that describes it. Both are immutable.
"""

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.errors import MissingInputError
from lineflow.functions.wording import promotion_verdict
from lineflow.sources.warehouse import Warehouse
from lineflow.sports import Sport
from lineflow.tables import MODEL_RUNS, PRODUCTION_MODELS, SKIPPED_MODELS


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Select the columns needed to review each run for promotion."""
    metric_cols = [
        "roc_auc",
        "accuracy",
        "precision_score",
        "recall_score",
        "brier_score",
    ]
    promotion_cols = ["production_auc", "auc_delta", "verdict", "promotion_candidate"]
    return runs.select(
        *MODEL_RUNS.key, "train_rows", "val_rows", *metric_cols, *promotion_cols
    )


def get_production_models(house: Warehouse, sport: Sport) -> DataFrame:
    """Return the run currently in production for each of the sport's scopes."""
    production = house.read(PRODUCTION_MODELS).filter(F.col("sport") == sport.code)
    return house.read(MODEL_RUNS).join(production, list(MODEL_RUNS.key), "left_semi")


def promote(house: Warehouse, runs: DataFrame) -> None:
    """Promote ``runs`` (at most one per sport and scope), recording the versions they replace."""
    key_cols = list(PRODUCTION_MODELS.key)
    with house.transaction():
        promoted = runs.selectExpr(*key_cols, "version AS promoted")
        joined = house.read(PRODUCTION_MODELS).join(promoted, key_cols, "full")
        history_expr = "IF(promoted != version, array_append(earlier, version), nvl(earlier, array()))"
        updates = {
            "version": F.coalesce("promoted", "version"),
            "earlier": F.expr(history_expr),
        }
        house.replace(PRODUCTION_MODELS, joined.withColumns(updates))


def roll_back(house: Warehouse, scopes: DataFrame) -> None:
    """Undo the last promotion of each sport and scope. Undoing the first leaves no production model."""
    key_cols = list(PRODUCTION_MODELS.key)
    with house.transaction():
        current = house.read(PRODUCTION_MODELS)
        restored = (
            current.join(scopes, key_cols, "left_semi")
            .filter("size(earlier) > 0")
            .selectExpr(
                *key_cols,
                "element_at(earlier, -1)",
                "slice(earlier, 1, size(earlier) - 1)",
            )
        )
        house.replace(
            PRODUCTION_MODELS,
            current.join(scopes, key_cols, "left_anti").union(restored),
        )


def promote_version(
    house: Warehouse, sport: Sport, model_scope: str, version: int
) -> DataFrame:
    """Promote one saved version to production, typically after a manual review of its metrics."""
    run = house.read(MODEL_RUNS).filter(
        _matches_scope(sport, model_scope) & (F.col("version") == version)
    )
    if run.isEmpty():
        raise MissingInputError(
            f"{sport.code} has no version {version} of {model_scope}"
        )
    promote(house, run)
    return house.read(PRODUCTION_MODELS)


def undo_promotion(house: Warehouse, sport: Sport, model_scope: str) -> DataFrame:
    """Roll back to the version that was in production before the last promotion."""
    production = house.read(PRODUCTION_MODELS).filter(
        _matches_scope(sport, model_scope)
    )
    if production.isEmpty():
        raise MissingInputError(
            f"{sport.code} has no production model of {model_scope}"
        )
    roll_back(house, production)
    return house.read(PRODUCTION_MODELS)


def record_skipped_scopes(
    house: Warehouse, sport: Sport, step: str, skipped: DataFrame
) -> None:
    """Record the scopes skipped by the latest run of ``step``, each with its ``reason``."""
    records = skipped.withColumns({"sport": F.lit(sport.code), "step": F.lit(step)})
    matches_step = (F.col("sport") == sport.code) & (F.col("step") == step)
    house.replace_where(SKIPPED_MODELS, matches_step, records)


def _matches_scope(sport: Sport, model_scope: str) -> Column:
    return (F.col("sport") == sport.code) & (F.col("model_scope") == model_scope)
