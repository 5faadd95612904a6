from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lineflow.session import build_session
from lineflow.sources.warehouse import Warehouse
from tests.support import get_data_dir, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A Spark session with a non-UTC time zone, to expose any session time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Path to the dataset with extra nulls and duplicates, or the same-size standard one if absent."""
    return (
        get_data_dir("odd")
        if Path(get_data_dir("odd")).is_dir()
        else get_data_dir("sf0.01")
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture
def house(spark, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins to simulate a cluster."""
    cluster_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, cluster_conf):
        yield
