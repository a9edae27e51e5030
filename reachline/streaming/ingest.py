"""Streaming sinks that route each row to a main table or a side table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from reachline.functions.clock import timestamp_literal, previous_midnight
from reachline.operators.history import History, previous_max
from reachline.operators.relational import Lookup, union_by_name
from reachline.schemas import LOADED_AT, TIME_RECEIVED
from reachline.session import checkpoint
from reachline.sources.csv_lines import parse_lines
from reachline.sources.store import Table


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether a micro-batch is new to the table rather than a replay after a restart."""
    return not table.version or batch_id > table.notes["batch_id"]


def append_once(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping it if it is already committed."""
    if is_new_batch(table, batch_id):
        table.append(df, {"batch_id": batch_id})


class CsvIngest:
    """Writes valid CSV lines to ``records`` as typed rows and the rest to ``quarantine`` as text."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.record = schema
        self.records = Table(spark, f"{folder}/records")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def __call__(self, lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(lines_df, self.record)
        valid_df = parsed_df.where("reason IS NULL").select(*self.record.names)
        invalid_df = parsed_df.where("reason IS NOT NULL").drop(*self.record.names)
        append_once(self.records, valid_df, batch_id)
        append_once(self.quarantine, invalid_df, batch_id)


class LateArrivalRouter:
    """Routes purchases that a one-day lookback would miss to ``late`` and the rest to ``main``.

    A load's cutoff is derived from the maximum timestamp of earlier loads. The maximum is tracked
    per load, so batches may split or combine loads freely. An out-of-order load can advance the
    cutoffs of loads that are already stored, in which case their rows are rerouted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.main = Table(spark, f"{folder}/main", LOADED_AT)
        self.late = Table(spark, f"{folder}/late", LOADED_AT)
        self._loads = Table(spark, f"{folder}/loads")

    def __call__(self, purchases: DataFrame, batch_id: int) -> None:
        metadata = {"batch_id": batch_id}
        if is_new_batch(self._loads, batch_id):
            self._loads.replace(self._loads_after(purchases), metadata)
        loads_df = self._loads.read()
        affected_days = self.main.days_around(loads_df.where("is_raised"))
        cutoff_lookup = Lookup(loads_df.select(LOADED_AT, "cutoff"), [LOADED_AT])

        def get_rows_to_route(*tables: Table) -> DataFrame:
            stored_dfs = [
                table.read(affected_days).select(*purchases.columns)
                for table in tables
                if affected_days
            ]
            joined_df = cutoff_lookup.join(
                union_by_name([purchases, *stored_dfs]), "left"
            )
            return joined_df.select(*purchases.columns, "cutoff")

        # Rows only move from `main` to `late`, so write `late` before removing them from `main`.
        is_late = expr(f"({TIME_RECEIVED} < cutoff) IS TRUE")
        if is_new_batch(self.late, batch_id):
            self.late.replace_days(
                get_rows_to_route(self.main, self.late).where(is_late),
                affected_days,
                metadata,
            )
        if is_new_batch(self.main, batch_id):
            self.main.replace_days(
                get_rows_to_route(self.main).where(~is_late).drop("cutoff"),
                affected_days,
                metadata,
            )

    def _loads_after(self, purchases: DataFrame) -> DataFrame:
        """Compute each load's max timestamp and ``cutoff``, flagging stored cutoffs that advance."""
        incoming_df = purchases.select(
            LOADED_AT, TIME_RECEIVED, timestamp_literal(None).alias("cutoff")
        )
        timestamps_df = incoming_df.withColumn("is_stored", lit(False))
        if self._loads.version:
            timestamps_df = union_by_name(
                [timestamps_df, self._loads.read().withColumn("is_stored", lit(True))]
            )
        max_exprs = [
            F.max(name).alias(name) for name in (TIME_RECEIVED, "cutoff", "is_stored")
        ]
        load_history = History.of(
            checkpoint(timestamps_df.groupBy(LOADED_AT).agg(*max_exprs)),
            [],
            [LOADED_AT],
        )
        cutoff = previous_midnight("latest")
        is_cutoff_advanced = col("is_stored") & ~cutoff.eqNullSafe(col("cutoff"))
        return load_history.scan(latest=previous_max(TIME_RECEIVED)).rows.select(
            LOADED_AT,
            TIME_RECEIVED,
            cutoff.alias("cutoff"),
            is_cutoff_advanced.alias("is_raised"),
        )
