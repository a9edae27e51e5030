"""Helpers for running Python functions over Arrow batches on the executors."""

import io
from collections.abc import Callable, Iterator
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from reachline.llm.hashing import run_starts
from reachline.session import new_scratch_path, get_shuffle_partitions
from reachline.sources.files import Folder

_BYTES_PER_CALL = 1 << 20
_ARCHIVE_NAME = "reachline-code.zip"


def distribute_library(spark: SparkSession) -> None:
    """Distribute this library to the executors via shared storage, unless already distributed."""
    if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    scratch_dir = new_scratch_path(spark, "code")
    Folder(spark, scratch_dir).create(_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_dir}/{_ARCHIVE_NAME}")


def arrow_batch_udf(return_type: str) -> Callable:
    """Return an Arrow UDF decorator, ensuring that executors can import this library."""
    distribute_library(SparkSession.active())
    return arrow_udf(return_type)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Call ``func`` with batches of complete groups (about 1 MB) and their boundary row offsets.

    ``key`` must be a non-null numeric column, and the caller must keep every group small. The
    partition count is fixed because Spark would otherwise coalesce by size, not by compute cost.
    """

    def split_and_apply(groups: pa.Table) -> Iterator[pa.RecordBatch]:
        bounds = np.append(run_starts(groups[key].to_numpy()), len(groups))
        if len(bounds) > 2 and groups.nbytes > _BYTES_PER_CALL:
            middle = bounds[len(bounds) // 2]
            yield from split_and_apply(groups[:middle])
            yield from split_and_apply(groups[middle:])
        elif len(groups):
            yield from func(groups, bounds)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            last_group_start = run_starts(table[key].to_numpy())[-1]
            yield from split_and_apply(table[:last_group_start])
            pending_batches = table[last_group_start:].to_batches()
        if pending_batches:
            yield from split_and_apply(pa.Table.from_batches(pending_batches))

    distribute_library(df.sparkSession)
    partitioned = df.repartition(
        num_partitions or get_shuffle_partitions(df.sparkSession), key
    )
    return partitioned.sortWithinPartitions(key).mapInArrow(process_partition, schema)
