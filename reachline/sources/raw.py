"""Batch and streaming readers for the raw Parquet tables, using their declared schemas."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reachline.functions.clock import TimestampLike, timestamp_literal
from reachline.schemas import LOADED_AT, RAW_TABLE_SCHEMAS, RECORD_SCHEMAS
from reachline.sources.csv_lines import numbered_lines, read_lines
from reachline.sources.files import Folder, create_stream_reader


@dataclass(frozen=True)
class RawTables:
    """Reader for raw tables, each stored as a file or folder at ``<folder>/<table>.parquet``.

    CSV exports are either tables of raw lines in ``folder``, or files in ``<csv_folder>/<table>``.
    """

    spark: SparkSession
    folder: str
    csv_folder: str | None = None

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(RAW_TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def exports(self, table_name: str, numbered: bool = False) -> DataFrame:
        """Read a table's CSV export lines. If ``numbered``, lines from files get a ``line_id``."""
        if self.csv_folder is None:
            return self.read(f"{table_name}_csv")
        folder_names = Folder(self.spark, self.csv_folder).names("*")
        if not set(folder_names) & set(RECORD_SCHEMAS):
            raise FileNotFoundError(
                f"{self.csv_folder} has none of the folders {list(RECORD_SCHEMAS)}"
            )
        if table_name not in folder_names:
            return self.spark.createDataFrame(
                [], RAW_TABLE_SCHEMAS[f"{table_name}_csv"]
            )
        read_fn = numbered_lines if numbered else read_lines
        return read_fn(self.spark, f"{self.csv_folder}/{table_name}")

    def stream(self, table_name: str) -> DataFrame:
        """Stream the table's rows as new files arrive."""
        reader = create_stream_reader(self.spark).schema(RAW_TABLE_SCHEMAS[table_name])
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{table_name}.parquet}}")

    @cached_property
    def radius_log(self) -> DataFrame:
        return self.read("radius_log")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.read("purchases")

    @cached_property
    def hourly_periods(self) -> DataFrame:
        return self.read("hourly_periods")


def filter_loaded_before(df: DataFrame, time: TimestampLike | None) -> DataFrame:
    """Return the rows loaded strictly before ``time``, or all rows if it is None."""
    return df if time is None else df.where(col(LOADED_AT) < timestamp_literal(time))
