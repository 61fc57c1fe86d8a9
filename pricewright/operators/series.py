"""Scalable window functions for series of any length.

A window partitioned by series processes a long series in a single task. This module instead
splits each series into blocks of consecutive rows and computes a function in three steps:

1. aggregate each block to one row;
2. run a window over a series' block aggregates to get the contribution of the other blocks;
3. join that back and compute the final result with a window inside each block.

The results are identical to those of a plain window, regardless of the block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    reverse,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from pricewright.session import checkpoint, materialize

BLOCK_COLUMN = "_block"
RANGE_COLUMN = "_range"
FIRST = Window.unboundedPreceding
LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class Series:
    """Defines how a table's rows are grouped into series, ordered and split into blocks.

    Attributes:
        keys: The columns that identify a series. They must not be null.
        order: The columns that sort its rows, ascending and without ties.
        block: A SQL expression that is non-decreasing within a series. Rows with equal values are
            processed in the same task.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    block: str

    @classmethod
    def by_time(cls, keys: Sequence[str], time_col: str, span: timedelta) -> "Series":
        """Define series with one row per timestamp, so that ``span`` limits the block size."""
        return cls(
            tuple(keys),
            (time_col,),
            f"unix_seconds({time_col}) div {int(span.total_seconds())}",
        )

    @classmethod
    def by_date(cls, keys: Sequence[str], date_col: str, days: int = 1024) -> "Series":
        """Define series with one row per date, so that a block holds at most ``days`` rows."""
        return cls(tuple(keys), (date_col,), f"floor(unix_date({date_col}) / {days})")

    @classmethod
    def by_range(cls, keys: Sequence[str], order: Sequence[str]) -> "Series":
        """Define series whose blocks are the partitions from `checkpoint_range_partitions`."""
        return cls(tuple(keys), tuple(order), RANGE_COLUMN)

    @property
    def block_of_row(self) -> Column:
        # A nullable join key would add a null filter to one side and prevent shuffle reuse.
        return expr(f"coalesce({self.block}, 0)")

    @property
    def block_key(self) -> list[str]:
        return [*self.keys, BLOCK_COLUMN]

    @property
    def within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.block_key).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)


def partition_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id as `RANGE_COLUMN`.

    The boundaries follow the data distribution, so a long series spans many similarly sized
    partitions even if it is skewed in time. They are sampled, and differ on each recomputation.
    """
    partitioned = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    return partitioned.withColumn(RANGE_COLUMN, spark_partition_id())


def checkpoint_range_partitions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply `partition_by_range` and checkpoint the result to keep the boundaries stable."""
    return checkpoint(partition_by_range(rows, keys, order))


@dataclass(frozen=True)
class SeriesFunction:
    """A window function expressed as the three steps described in the module docstring.

    Attributes:
        summarise: Aggregates a block, given the series' sort key.
        carry: Computes each block's context from the aggregates, given the window across blocks.
        finish: Computes each row's result from that context, given the window within the block.
    """

    summarise: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def apply_series_functions(
    rows: DataFrame, series: Series, **functions: SeriesFunction
) -> DataFrame:
    """Add one column per function. All functions share a single shuffle of ``rows``."""
    with_block = rows.withColumn(BLOCK_COLUMN, series.block_of_row)
    sort_key = struct(*series.order)
    across_blocks = series.across_blocks
    within_block = series.within_block
    named_funcs = functions.items()
    block_context = (
        with_block.groupBy(*series.block_key)
        .agg(*(func.summarise(sort_key).alias(name) for name, func in named_funcs))
        .withColumns(
            {name: func.carry(col(name), across_blocks) for name, func in named_funcs}
        )
    )
    return (
        with_block.join(block_context, series.block_key)
        .withColumns(
            {name: func.finish(col(name), within_block) for name, func in named_funcs}
        )
        .select(*rows.columns, *functions)
    )


def get_row_at_position(
    rows: DataFrame, series: Series, position_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return the row of each series at the zero-based position ``position_fn(series_length)``.

    Block sizes identify the block that contains the row, so only that block is sorted.
    """
    with_block = rows.withColumn(BLOCK_COLUMN, series.block_of_row)
    block_size = col("_size")
    series_length, block_offset = (
        func.carry(block_size, series.across_blocks) for func in (length(), position())
    )
    target_blocks = (
        with_block.groupBy(*series.block_key)
        .agg(count("*").alias("_size"))
        .withColumn("_wanted", position_fn(series_length) - block_offset + 1)
        .filter("_wanted BETWEEN 1 AND _size")
    )
    return (
        with_block.join(materialize(target_blocks), series.block_key)
        .withColumn("_number", row_number().over(series.within_block))
        .filter("_number = _wanted")
        .select(*rows.columns)
    )


def position() -> SeriesFunction:
    """Return the row's zero-based position in the series."""
    return sum_before(lit(1))


def length() -> SeriesFunction:
    """Return the number of rows in the series."""
    return SeriesFunction(
        summarise=lambda _: count("*"),
        carry=lambda block_size, window: F.sum(block_size).over(
            window.rowsBetween(FIRST, LAST)
        ),
        finish=lambda total, _: total,
    )


def sum_before(value: Column) -> SeriesFunction:
    """Return the sum of ``value`` over the preceding rows of the series, or 0 for the first row."""

    def sum_preceding(column: Column, window: WindowSpec) -> Column:
        return coalesce(F.sum(column).over(window.rowsBetween(FIRST, -1)), lit(0))

    return SeriesFunction(
        summarise=lambda _: F.sum(value),
        carry=sum_preceding,
        finish=lambda prior_sum, window: prior_sum + sum_preceding(value, window),
    )


def moving_average(value: Column, period: int) -> SeriesFunction:
    """Average a non-null double over the last ``period`` rows; null until the window is full."""

    def collect_latest_values(sort_key: Column) -> Column:
        entries = collect_list(struct(sort_key, value.alias("value")))
        return F.slice(sort_array(entries, asc=False)["value"], 1, period - 1)

    def collect_prior_values(latest_values: Column, window: WindowSpec) -> Column:
        prior_blocks = collect_list(latest_values).over(window.rowsBetween(-period, -1))
        return F.slice(flatten(reverse(prior_blocks)), 1, period - 1)

    def compute_mean(prior_values: Column, window: WindowSpec) -> Column:
        num_missing = greatest(period - row_number().over(window), lit(0))
        block_sum = F.sum(value).over(window.rowsBetween(1 - period, 0))
        prior_sum = aggregate(
            F.slice(prior_values, 1, num_missing), lit(0.0), lambda acc, x: acc + x
        )
        return when(num_missing <= size(prior_values), (block_sum + prior_sum) / period)

    return SeriesFunction(collect_latest_values, collect_prior_values, compute_mean)


def running_min(value: Column) -> SeriesFunction:
    """Return the minimum non-null ``value`` up to and including the current row."""
    return SeriesFunction(
        summarise=lambda _: F.min(value),
        carry=lambda block_min, window: F.min(block_min).over(
            window.rowsBetween(FIRST, -1)
        ),
        finish=lambda prior_min, window: least(
            prior_min, F.min(value).over(window.rowsBetween(FIRST, 0))
        ),
    )


def previous_row(*columns: str) -> SeriesFunction:
    """Return a struct of the given columns from the previous row, or null for the first row."""
    return _adjacent_row(struct(*columns), max_by, lag)


def next_row(*columns: str) -> SeriesFunction:
    """Return a struct of the given columns from the next row, or null for the last row."""
    return _adjacent_row(struct(*columns), min_by, lead)


def _adjacent_row(
    row: Column, boundary_fn: Callable[..., Column], offset_fn: Callable[..., Column]
) -> SeriesFunction:
    return SeriesFunction(
        summarise=lambda sort_key: boundary_fn(row, sort_key),
        carry=lambda boundary_row, window: offset_fn(boundary_row).over(window),
        finish=lambda boundary_row, window: coalesce(
            offset_fn(row).over(window), boundary_row
        ),
    )
