"""Spark session setup, shared scratch storage and explicit partitioning helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.types import StructType

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# This many bytes of compressed raw readings can hold half a million days, which take about 100 MB to aggregate.
_GROUPED_BYTES_PER_TASK = 2 * 2**20
# The size Spark reports for a source without size statistics.
_UNKNOWN_BYTES = 2**63 - 1

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("block_end", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a Spark session tuned for these jobs. Results are the same on any other session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Raw text compresses about 20x and is expensive to parse, so small files are worth splitting.
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # A single job generates more classes than the default codegen cache holds, causing repeated recompilation.
        "spark.sql.codegen.cache.maxEntries": "4000",
        # Let window functions reuse the sort order within a bucket to avoid a sort.
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        # Streaming state grows with the number of gauges, so keep it off-heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Recording the call site of every column operation would more than double the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Training repeatedly allocates and frees large arrays. Prevent glibc from returning that memory to the OS.
        "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
        "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 * 2**20),
    }
    builder = SparkSession.builder.appName("spatecast").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spatecast-"))
        root = sc.getCheckpointDir()
    return (
        f"{root.rstrip('/')}/spatecast-{sc.applicationId}/{purpose}-{uuid.uuid4().hex}"
    )


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem for ``path`` and the fully qualified path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(jvm_path)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    path = scratch_path(spark, purpose)
    fs, qualified_path = hadoop_path(spark, path)
    fs.mkdirs(qualified_path)
    fs.deleteOnExit(qualified_path)
    return path


def _schedule_cleanup(spark: SparkSession, new_path: str, lasting: bool) -> None:
    fs, qualified_path = hadoop_path(spark, new_path)
    if not lasting and (stack := _cleanup_stack.get()):
        stack.callback(fs.delete, qualified_path, True)
    else:
        fs.deleteOnExit(qualified_path)


def materialize(
    rows: DataFrame, partition_by: str | None = None, *, lasting: bool = False
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back to avoid recomputation.

    The table is in shared storage, so it survives executor loss. It is deleted when the application
    exits, or when the enclosing ``short_lived_copies`` block exits unless ``lasting`` is set.
    The ``partition_by`` column moves to the end of the schema and enables partition pruning.
    """
    spark = rows.sparkSession
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    _schedule_cleanup(spark, path, lasting)
    fields = sorted(rows.schema, key=lambda field: field.name == partition_by)
    return spark.read.schema(StructType(fields)).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Like ``materialize``, but bucket the table by ``key`` and sort it by ``key`` and ``sort_cols``.

    Any number of windows, aggregations and joins on that key can then read it without a shuffle. Bucketing
    requires catalog metadata, so the table is registered in the session catalog just long enough to load it.
    """
    spark = rows.sparkSession
    table_name = f"spatecast_{uuid.uuid4().hex}"
    path = scratch_path(spark, "table")
    num_buckets = task_count(spark)
    # Use one task per bucket so that each bucket is a single sorted file.
    writer = (
        rows.repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(key, *sort_cols)
    )
    writer.saveAsTable(table_name, "parquet", "errorifexists", path=path)
    _schedule_cleanup(spark, path, lasting=False)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def short_lived_copies() -> Iterator[None]:
    """On exit, delete the temporary tables that ``materialize`` created on this thread inside the block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def arrow_batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Set the Arrow batch size to ``size`` bytes for jobs that this thread submits inside the block.

    The session config and other threads are unaffected. A size set on the session takes precedence.
    """
    sc = spark.sparkContext
    previous_size = sc.getLocalProperty(_ARROW_BATCH_SETTING)
    sc.setLocalProperty(_ARROW_BATCH_SETTING, str(size))
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_BATCH_SETTING, previous_size)


class BroadcastValue:
    """Broadcast variable for an object defined in this package. The caller must bound its size.

    Spark's built-in broadcast pickles classes by reference, and the executors cannot import them. Each worker
    deserializes the value once and reuses it across tasks, along with any state the value has cached.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]

    def destroy(self) -> None:
        """Release the broadcast on the driver and executors. Call only once no job needs it."""
        self._broadcast.destroy()


def task_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return the session's shuffle partition count, with a minimum of ``per_core`` tasks per core."""
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        num_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(num_partitions, per_core * spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before CPU-intensive work.

    Adaptive query execution coalesces partitions by size, which would leave cores idle while a few tasks
    parse documents or build features. An explicit partition count prevents that.
    """
    return rows.repartition(task_count(rows.sparkSession), key)


def _source_bytes(rows: DataFrame) -> int:
    """Sum the known source table sizes of ``rows`` from plan statistics, without scanning any data."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def repartition_by_size(rows: DataFrame, key: str) -> DataFrame:
    """Like ``spread``, but scale the partition count with input size, for steps that buffer a whole partition."""
    return rows.repartition(
        max(
            _source_bytes(rows) // _GROUPED_BYTES_PER_TASK,
            task_count(rows.sparkSession),
        ),
        key,
    )


def group_by_high_cardinality(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` whose cardinality may approach the row count, such as the days of raw readings.

    Map-side aggregation holds every key of its input split, and splits grow with the table to tens of millions
    of rows. Large tables are therefore repartitioned by key first, with a partition count that scales with size.
    """
    spark = rows.sparkSession
    num_tasks = _source_bytes(rows) // _GROUPED_BYTES_PER_TASK
    if num_tasks > spark.sparkContext.defaultParallelism:
        rows = rows.repartition(max(num_tasks, task_count(spark)), *keys)
    return rows.groupBy(*keys)


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so one job's final tasks overlap with another's first tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
