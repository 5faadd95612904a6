"""SparkSession configuration, the shared scratch directory and helpers for running actions."""

import tempfile
import threading
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SQL_DEFAULTS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows expand to roughly 30x their compressed size when a task sorts or groups them.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    # Python workers hold several arrays per batch, so batches of long strings must stay small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # JSON objects with duplicate keys are still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Payloads are always read in full, so variant shredding would only add overhead.
    "spark.sql.variant.writeShredding.enabled": "false",
    # Daily sketches per bookmaker or prop type have a few hundred groups; avoid the sort fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Jobs repeat identical stages; omitting IDs from class names lets them share the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The live picks stream keeps state for every series of a date, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# In local mode, opening and listing files is cheap, and small inputs should still use all cores.
_LOCAL_SQL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

_SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# In local mode, the driver JVM also runs the tasks and compiles many short stages.
_LOCAL_JVM_CONFIG = {
    "spark.driver.memory": "4g",
    # Each stage allocates a full broadcast block, and gradient boosting runs thousands of stages.
    "spark.broadcast.blockSize": "256k",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:InitialRAMPercentage=6"
        " -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
}

_MAX_CONCURRENT_ACTIONS = 8

_checkpoint_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs; ``master`` defaults to ``spark-submit``'s."""
    builder = SparkSession.builder.appName("lineflow").config(map=_SESSION_CONFIG)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_JVM_CONFIG if _is_local(master) else {}
        )
    return apply_defaults(builder.config(map=settings or {}).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the SQL defaults that the jobs rely on without overriding existing settings."""
    defaults = dict(_SQL_DEFAULTS)
    if _is_local(spark.sparkContext.master):
        num_cores = str(spark.sparkContext.defaultParallelism)
        defaults |= _LOCAL_SQL_DEFAULTS | {"spark.sql.shuffle.partitions": num_cores}
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the directory shared by all executors."""
    return f"{_get_shared_dir(spark).rstrip('/')}/lineflow/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    _get_shared_dir(df.sparkSession)
    return df.checkpoint()


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before expensive per-row work.

    Spark sizes partitions by bytes and would otherwise coalesce a small input into a single task.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _is_local(master: str) -> bool:
    return master.startswith("local")


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _checkpoint_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if shared_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="lineflow-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir
