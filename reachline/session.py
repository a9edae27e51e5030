"""Spark session helpers, library settings and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


class Setting(NamedTuple):
    """An integer tuning parameter read from the Spark configuration. Does not affect results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum row count at which a hot key may be worth splitting across tasks.
HOT_KEY_ROWS = Setting("spark.reachline.busyKeyRows", 1_000_000)
# Lookup tables whose measured size exceeds this use a salted shuffle join instead of a broadcast.
BROADCAST_BYTES = Setting("spark.reachline.broadcastBytes", 32 << 20)
# Loads and changes with at least this many rows use extra passes to reduce shuffle volume.
BULK_ROWS = Setting("spark.reachline.bulkRows", 100_000)
# Days per partition of a stored table; takes effect on the next full write.
PARTITION_DAYS = Setting("spark.reachline.partitionDays", 1)
# Number of change sets to accumulate before rewriting the affected partitions.
PENDING_CHANGE_SETS = Setting("spark.reachline.pendingChangeSets", 12)
# A running job deletes the files it wrote once they are this many versions out of date.
RETAINED_VERSIONS = Setting("spark.reachline.keptVersions", 24)
# Maximum number of files per streaming micro-batch; 0 means no limit.
FILES_PER_BATCH = Setting("spark.reachline.filesPerBatch", 0)

_FOLDER_LOCK = threading.Lock()
# Use a Spark local property rather than a variable so that `run_concurrently` threads inherit it.
_TEMP_FOLDER_KEY = "reachline.temporaryFolder"


def create_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for one machine. On a cluster, use the ``spark-submit`` session."""
    defaults = {
        "spark.driver.memory": "4g",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("reachline")
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="reachline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only local mode can do without."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            if configured_dir is None and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or _create_temp_folder())
    return f"{configured_dir or sc.getCheckpointDir()}/{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique path in the shared folder."""
    return f"{_get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Redirect `materialize` output to a temporary folder that is deleted when the block exits.

    Use for steps that write a table and return nothing, so repeated runs do not accumulate files.
    """
    sc = spark.sparkContext
    folder = new_scratch_path(spark, "temporary")
    previous_folder = sc.getLocalProperty(_TEMP_FOLDER_KEY)
    sc.setLocalProperty(_TEMP_FOLDER_KEY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_TEMP_FOLDER_KEY, previous_folder)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions, so that it survives executor loss."""
    _get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Prefer to `checkpoint` for large, partially read results."""
    spark = df.sparkSession
    parent_folder = spark.sparkContext.getLocalProperty(
        _TEMP_FOLDER_KEY
    ) or _get_shared_folder(spark)
    folder = f"{parent_folder}/rows-{uuid.uuid4().hex}"
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
