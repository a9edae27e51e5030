"""Test spies that record input row counts of shuffle steps and query plans of table writes."""

from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def rows_reaching(module, function: str):
    """Record the total DataFrame rows passed to each call of a module's function in the block."""
    counts = []
    original_function = getattr(module, function)

    def count_and_call(*args):
        counts.append(sum(arg.count() for arg in args if isinstance(arg, DataFrame)))
        return original_function(*args)

    with mock.patch.object(module, function, count_and_call):
        yield counts


@contextmanager
def plans_written_to(folder: str):
    """Record the query plan of each Parquet write under `folder` in the block."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, **options):
        if path.startswith(folder):
            plans.append(get_query_plan(writer._df))
        original_parquet(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans
