"""Per-key window functions that stay parallel under data skew.

``Window.partitionBy(key)`` sends all rows for a key to one task. `History` first counts rows per
key and uses a standard window if no key far exceeds the average partition size. Otherwise it splits
hot keys into contiguous slices, evaluates the window within each slice, and merges the results with
a one-row summary of the other slices. Hot-key rows are materialized between scans to avoid
recomputation; all other keys still use the standard window. Both strategies produce the same
results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
)

from reachline.functions.clock import ColumnOrSql, as_column
from reachline.operators.relational import left_join_small_table, union_by_name
from reachline.session import (
    HOT_KEY_ROWS,
    checkpoint,
    materialize,
    get_shuffle_partitions,
)

_WHOLE, _SLICE, _TIE = "_whole", "_slice", "_tie"

# Minimum number of rows that justifies the overhead of a separate task.
_ROWS_PER_TASK = 15_000

# The slice count scales with the task count rather than the row count, and is capped. This bounds
# the size of the sample and of both broadcast tables: slice boundaries and slice summaries.
_MAX_SLICES = 65_536
_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 32

_PRECEDING_FRAME = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_CUMULATIVE_FRAME = "OVER ({window} ROWS UNBOUNDED PRECEDING)"
_POSITION_IF_NOT_NULL = "if({value} IS NULL, NULL, {position})"


@dataclass(frozen=True)
class WindowAggregate:
    """SQL templates for a window aggregate that can be computed per slice and then merged.

    ``within`` is evaluated over the rows of a slice, and ``summary`` reduces a slice to one value.
    ``across`` is evaluated over those summaries, and ``merge`` combines its result with ``within``.
    """

    value: str
    within: str
    summary: str
    across: str
    merge: str = "coalesce({own}, {others})"


def previous_non_null(value_expr: str) -> WindowAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    last_sql = "last({value}) IGNORE NULLS " + _PRECEDING_FRAME
    return WindowAggregate(
        value_expr, last_sql, "max_by({value}, " + _POSITION_IF_NOT_NULL + ")", last_sql
    )


def forward_fill(value_expr: str) -> WindowAggregate:
    """Build an aggregate for the last non-null value at or before the current row."""
    return replace(
        previous_non_null(value_expr),
        within="last({value}) IGNORE NULLS " + _CUMULATIVE_FRAME,
    )


def next_non_null(value_expr: str) -> WindowAggregate:
    """Build an aggregate for the first non-null value after the current row."""
    # `lead` runs in linear time; `first` over an UNBOUNDED FOLLOWING frame would be quadratic.
    lead_sql = "lead({value}) IGNORE NULLS OVER ({window})"
    return WindowAggregate(
        value_expr, lead_sql, "min_by({value}, " + _POSITION_IF_NOT_NULL + ")", lead_sql
    )


def previous_max(value_expr: str) -> WindowAggregate:
    """Build an aggregate for the maximum value before the current row."""
    max_sql = "max({value}) " + _PRECEDING_FRAME
    return WindowAggregate(
        value_expr, max_sql, "max({value})", max_sql, merge="greatest({own}, {others})"
    )


def running_total(value_expr: str) -> WindowAggregate:
    """Build a cumulative sum that includes the current row and treats nulls as 0."""
    sum_sql = "sum({value}) "
    merge_sql = "{own} + coalesce({others}, 0)"
    return WindowAggregate(
        f"coalesce({value_expr}, 0)",
        sum_sql + _CUMULATIVE_FRAME,
        sum_sql,
        sum_sql + _PRECEDING_FRAME,
        merge_sql,
    )


@dataclass(frozen=True)
class History:
    """Rows partitioned by key and ordered, supporting any number of `scan` calls."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _tasks: int
    _slices: DataFrame | None = None
    _is_shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: Sequence[DataFrame] = (),
    ) -> History:
        """Create a history of ``df`` ordered within ``keys``, or globally if there are no keys.

        ``sized_by`` lists DataFrames used to estimate skew. They should be cheaper to count than
        ``df`` and have roughly as many rows per key or more, typically its raw source tables.
        """
        key_counts_df = (
            union_by_name(source_df.select(*keys) for source_df in sized_by or [df])
            .groupBy(*keys)
            .count()
        )
        max_key_rows, total_rows = key_counts_df.selectExpr(
            "nvl(max(count), 0)", "nvl(sum(count), 0)"
        ).first()
        num_partitions = min(
            max(total_rows // _ROWS_PER_TASK, 2),
            get_shuffle_partitions(df.sparkSession),
        )
        avg_partition_rows = total_rows / get_shuffle_partitions(df.sparkSession)
        is_skewed = max_key_rows > max(
            HOT_KEY_ROWS.get(df.sparkSession), 2 * avg_partition_rows
        )
        if not keys:
            df, keys = df.withColumn(_WHOLE, lit(0)), [_WHOLE]
        if not is_skewed:
            return cls(df, tuple(keys), tuple(order), num_partitions)
        # The tie-breaker allows a slice boundary between rows with equal sort keys.
        df = materialize(df.withColumn(_TIE, monotonically_increasing_id()))
        unsliced_df, sliced_df = _slice(df, keys, [*order, _TIE])
        return cls(unsliced_df, tuple(keys), (*order, _TIE), num_partitions, sliced_df)

    @property
    def is_sliced(self) -> bool:
        return self._slices is not None

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        df = union_by_name([self._rows, self._slices]) if self.is_sliced else self._rows
        return df.drop(_WHOLE, _SLICE, _TIE)

    def where(self, condition: Column | str) -> History:
        """Filter rows by ``condition``. Subsequent scans only include the matching rows."""
        return self._mapped(lambda df: df.where(condition))

    def with_columns(self, **columns: ColumnOrSql) -> History:
        """Add columns computed from row-level expressions."""
        new_columns = {name: as_column(column) for name, column in columns.items()}
        return self._mapped(lambda df: df.withColumns(new_columns))

    def scan(self, **aggregates: WindowAggregate) -> History:
        """Add a column per aggregate. Chained scans of unsliced keys share one shuffle and sort."""
        # Use a fixed partition count because adaptive query execution cannot anticipate that most
        # callers explode the rows afterwards.
        df = (
            self._rows
            if self._is_shuffled
            else self._rows.repartition(self._tasks, *self.keys)
        )
        return replace(
            self,
            _rows=self._within(df, self.keys, aggregates),
            _slices=self._scan_slices(aggregates) if self.is_sliced else None,
            _is_shuffled=True,
        )

    def _mapped(self, transform: Callable[[DataFrame], DataFrame]) -> History:
        sliced_df = transform(self._slices) if self.is_sliced else None
        return replace(self, _rows=transform(self._rows), _slices=sliced_df)

    def _within(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        aggregates: dict[str, WindowAggregate],
    ) -> DataFrame:
        window = _window_spec_sql(partition_cols, self.order)
        return df.withColumns(
            {
                name: _render_template(agg.within, agg.value, window=window)
                for name, agg in aggregates.items()
            }
        )

    def _scan_slices(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        sliced_df = materialize(self._slices) if self._is_shuffled else self._slices
        partition_cols = [*self.keys, _SLICE]
        merged_columns = {
            name: expr(agg.merge.format(own=name, others=f"_others.{name}"))
            for name, agg in aggregates.items()
        }
        partial_df = self._within(
            sliced_df.repartition(self._tasks, *partition_cols),
            partition_cols,
            aggregates,
        )
        joined_df = left_join_small_table(
            partial_df, self._other_slices(sliced_df, aggregates), partition_cols
        )
        return joined_df.withColumns(merged_columns).drop("_others")

    def _other_slices(
        self, df: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Return one row per slice with the partial aggregates from its key's other slices."""
        sort_key = f"struct({', '.join(self.order)})"
        window = _window_spec_sql(self.keys, [_SLICE])
        summary_exprs, cross_slice_exprs = [], []
        for name, agg in aggregates.items():
            summary_exprs.append(
                _render_template(agg.summary, agg.value, position=sort_key).alias(name)
            )
            cross_slice_exprs.append(
                _render_template(agg.across, name, window=window).alias(name)
            )
        return (
            df.groupBy(*self.keys, _SLICE)
            .agg(*summary_exprs)
            .select(*self.keys, _SLICE, struct(*cross_slice_exprs).alias("_others"))
        )


def _window_spec_sql(partition_cols: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)}"


def _render_template(template: str, value_expr: str, **substitutions: str) -> Column:
    return expr(template.format(value=f"({value_expr})", **substitutions))


def _slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, ...]:
    """Split ``df`` into regular-key rows and hot-key rows with a zero-based slice index.

    Keys smaller than an average partition are left unsliced. Boundaries are evenly spaced rows of a
    sample. Sampling only affects slice balance; no rows are dropped.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    total_rows = df.count()
    num_slices = min(_SLICES_PER_TASK * num_partitions, _MAX_SLICES)
    rows_per_slice = total_rows // num_slices + 1
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sort_key = struct(*order)
    boundaries_df = checkpoint(
        df.select(*keys, sort_key.alias("_cut"))
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .where(col("_rank") % samples_per_slice == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        .where(size("_cuts") >= total_rows // num_partitions // rows_per_slice)
    )
    df = left_join_small_table(df, boundaries_df, keys)

    # Binary search for the number of boundaries at or before each row, one projection per bit.
    sliced_df = df.where("_cuts IS NOT NULL").withColumns(
        {_SLICE: lit(0), "_position": sort_key}
    )
    for step in (1 << bit for bit in reversed(range(num_slices.bit_length()))):
        boundary_reached = f"try_element_at(_cuts, {_SLICE} + {step}) <= _position"
        sliced_df = sliced_df.withColumn(
            _SLICE, expr(f"{_SLICE} + if({boundary_reached}, {step}, 0)")
        )
    return df.where("_cuts IS NULL").drop("_cuts"), sliced_df.drop("_cuts", "_position")
