"""Evaluation and calibration queries for the predicted probabilities of issued picks."""

from pyspark.sql import DataFrame, SparkSession

from lineflow.ml import calibration, monitoring
from lineflow.queries.context import read
from lineflow.tables import RECOMMENDATIONS


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each pick's probability using graded picks of the same sport and prop type."""
    return calibration.calibrate_picks(*read(spark, data_dir, RECOMMENDATIONS))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC-AUC, accuracy, precision, recall and Brier score per model version."""
    return monitoring.compute_version_metrics(*read(spark, data_dir, RECOMMENDATIONS))


def promotion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model version outperformed the best previous version."""
    return monitoring.compute_promotion_history(*read(spark, data_dir, RECOMMENDATIONS))


def calibration_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and market probabilities with observed hit rates, per probability bin."""
    return monitoring.compute_calibration(*read(spark, data_dir, RECOMMENDATIONS))


def edge_decile_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate by edge decile and prop type, to check if higher edges hit more often."""
    return monitoring.compute_edge_deciles(*read(spark, data_dir, RECOMMENDATIONS))


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model and market ROC-AUC over a trailing four-week window for each date."""
    return monitoring.compute_trailing_auc(*read(spark, data_dir, RECOMMENDATIONS))
