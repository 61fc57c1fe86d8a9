"""Train/test splits with exact sizes."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, lit, shiftright, when, xxhash64

from pricewright.operators.series import (
    Series,
    length,
    apply_series_functions,
    position,
    get_row_at_position,
)

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"

# Each pass of `_find_exact_quantile` resolves this many bits and collects at most 2 ** 12 counts.
_BITS_PER_PASS = 12


def chronological_split(
    rows: DataFrame, series: Series, test_share: float = 0.2
) -> DataFrame:
    """Add ``split``: test for the last ``test_share`` of each series (rounded up), else train."""
    fraction = _to_exact_fraction(test_share)
    is_test = f"(_length - _position - 1) * {fraction.denominator} < _length * {fraction.numerator}"
    return _with_position_expr(rows, series, "split", f"if({is_test}, 'test', 'train')")


def get_first_test_rows(
    rows: DataFrame, series: Series, test_share: float = 0.2
) -> DataFrame:
    """Return the first row of each series that `chronological_split` assigns to the test set."""
    train_fraction = 1 - _to_exact_fraction(test_share)

    def get_train_size(count: Column) -> Column:
        return call_function(
            "div", count * train_fraction.numerator, lit(train_fraction.denominator)
        )

    return get_row_at_position(rows, series, get_train_size)


def assign_chronological_folds(
    rows: DataFrame, series: Series, num_folds: int
) -> DataFrame:
    """Split each series into evenly sized consecutive folds, numbered from 0 in ``part``."""
    return _with_position_expr(
        rows, series, "part", f"int({num_folds} * _position div _length)"
    )


def random_split(
    rows: DataFrame, id_cols: Sequence[str], test_share: float = 0.3, seed: int = 42
) -> DataFrame:
    """Add ``split``: test for exactly ``test_share`` of the rows (rounded up), else train.

    Each row's unique key, ``id_cols``, is hashed with the seed, and the smallest hashes form the
    test set. The assignment is therefore independent of row order and partitioning, and the rows
    are never shuffled.
    """
    row_hash = xxhash64(lit(seed), *id_cols)
    max_test_hash = _find_exact_quantile(rows, row_hash, _to_exact_fraction(test_share))
    return rows.withColumn(
        "split", when(row_hash <= max_test_hash, "test").otherwise("train")
    )


def _to_exact_fraction(test_share: float) -> Fraction:
    """Convert to a fraction without floating-point error, so 0.3 of 10 rows is exactly 3."""
    if not 0 < test_share < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not at {test_share}."
        )
    return Fraction(test_share).limit_denominator(1_000_000)


def _with_position_expr(
    rows: DataFrame, series: Series, output_col: str, sql_expr: str
) -> DataFrame:
    with_position = apply_series_functions(
        rows, series, _position=position(), _length=length()
    )
    return with_position.select(*rows.columns, expr(sql_expr).alias(output_col))


def _find_exact_quantile(
    rows: DataFrame, row_hash: Column, quantile: Fraction
) -> int | None:
    """Find an exact quantile of 64-bit hashes by radix selection on successively longer prefixes."""
    hashes = rows.select(row_hash.alias("ticket"))
    rank = None
    for shift in (*range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS), 0):
        prefix = shiftright("ticket", shift)
        buckets = sorted(
            hashes.groupBy(prefix).agg(F.count("*"), F.max("ticket")).collect()
        )
        if not buckets:
            return None
        rank = rank or math.ceil(quantile * sum(count for _, count, _ in buckets))
        for bucket_prefix, count, max_hash in buckets:
            if rank == count or (rank < count and shift == 0):
                return max_hash
            if rank < count:
                hashes = hashes.filter(prefix == bucket_prefix)
                break
            rank -= count
    raise AssertionError("The last pass always finds the ticket.")
