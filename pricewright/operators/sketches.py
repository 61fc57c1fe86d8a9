"""Approximate aggregations using fixed-size sketches that each task builds before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    when,
    xxhash64,
)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14


def estimate_value_ranges(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute a column's exact count, min and max, and approximate `QUANTILES`, per group."""
    approx_quantiles = percentile_approx(
        value_col, list(QUANTILES.values()), RANK_ACCURACY
    )
    return (
        rows.groupBy(*group_cols)
        .agg(
            count(value_col).alias("row_count"),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
            approx_quantiles.alias("estimates"),
        )
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def approx_distinct(*columns: str) -> Column:
    """Estimate the number of distinct combinations in which none of the columns is null."""
    all_non_null = expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
    sketch = hll_sketch_agg(when(all_non_null, xxhash64(*columns)), REGISTER_BITS)
    return hll_sketch_estimate(sketch)
