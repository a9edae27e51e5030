"""Helpers for running micro-batch updates over one or more streams."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct

from reachline.operators.relational import union_by_name
from reachline.session import temporary_results
from reachline.sources.files import Folder


def run_stream(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    stream_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Write each micro-batch to ``sink``, resuming from the checkpoint in ``stream_dir``.

    By default, return once all available data has been processed. If ``trigger_interval`` is set
    (e.g. '1 minute'), block until the query is stopped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_results(stream.sparkSession):
            sink(batch, batch_id)

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = stream.writeStream.option("checkpointLocation", f"{stream_dir}/progress")
    writer.foreachBatch(process_batch).trigger(**trigger).start().awaitTermination()
    if not Folder(stream.sparkSession, stream_dir).names("progress/commits/*"):
        # No data has arrived yet. Process an empty batch so the output tables exist and can be read.
        process_batch(stream.sparkSession.createDataFrame([], stream.schema), -1)


def run_streams(
    streams: list[DataFrame],
    update: Callable[..., None],
    stream_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Call ``update`` for each micro-batch, passing one DataFrame per input stream.

    The streams are unioned into one query, so they advance together and the tables have a
    single writer.
    """
    names = [f"stream_{index}" for index in range(len(streams))]
    combined_stream = union_by_name(
        stream.select(struct("*").alias(name)) for name, stream in zip(names, streams)
    )

    def dispatch_batch(batch: DataFrame, _batch_id: int) -> None:
        update(*[batch.where(isnotnull(name)).select(f"{name}.*") for name in names])

    run_stream(combined_stream, dispatch_batch, stream_dir, trigger_interval)
