"""Readers for plain Parquet files written with older schema versions.

Files are read with the current declared schema, which matches columns by name and fills missing
ones with null. Unlike schema merging, this avoids scanning the file footers.
"""

from pyspark.sql import DataFrame, SparkSession

from lineflow.sports import NBA
from lineflow.tables import FEATURE_DDL, RECOMMENDATIONS


def read_training_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled rows from all daily feature files under ``path``."""
    return (
        spark.read.schema(FEATURE_DDL).parquet(path).filter("actual_result IS NOT NULL")
    )


def read_archived_picks(spark: SparkSession, *paths: str) -> DataFrame:
    """Read recommendations of any schema version. Rows that predate ``sport`` default to NBA."""
    return (
        spark.read.schema(RECOMMENDATIONS.ddl)
        .parquet(*paths)
        .fillna({"sport": NBA.code})
    )
