"""Pre-aggregation of training rows by feature bin, for algorithms that make many passes.

Trees only see binned feature values, so rows with the same bins and label are indistinguishable
and can be replaced by one weighted row. A bar's prices and averages are close in value, so the
number of distinct bin combinations grows far more slowly than the row count.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, percentile, pmod, xxhash64

WEIGHT_COLUMN = "_rows"

# At or below this row count, groups are too small to justify the cost of aggregating.
FEW_ROWS = 200_000

# Minimum sample size for estimating bin edges. MLlib itself uses 10,000.
_QUANTILE_SAMPLE_ROWS = 20_000


def should_aggregate(rows: DataFrame) -> bool:
    return rows.count() > FEW_ROWS


def fit_quantile_bins(
    rows: DataFrame, features: Sequence[str], max_bins: int, seed: int
) -> Bucketizer:
    """Return a Bucketizer that splits each feature into at most ``max_bins`` quantile bins.

    Bin edges come from a hash-based sample, so they do not depend on row order or partitioning.
    """
    # Cast to float to drop the low-order digits of averages, which depend on summation order.
    hash_cols = (
        col(name).cast("float") if name in features else name for name in rows.columns
    )
    hash_bucket = pmod(
        xxhash64(lit(seed), *hash_cols),
        lit(max(rows.count() // _QUANTILE_SAMPLE_ROWS, 1)),
    )
    probabilities = [i / max_bins for i in range(1, max_bins)]
    [quantiles] = (
        rows.filter(hash_bucket == 0)
        .agg(*(percentile(f, probabilities) for f in features))
        .collect()
    )
    # Assign values equal to an edge to the lower bin, so a frequent minimum value gets its own bin.
    inner_splits = (
        sorted({math.nextafter(edge, math.inf) for edge in edges or [0]})
        for edges in quantiles
    )
    return Bucketizer(
        splitsArray=[[-math.inf, *splits, math.inf] for splits in inner_splits],
        inputCols=list(features),
        outputCols=[f"_{name}_bin" for name in features],
        handleInvalid="keep",
    )


def count_by_bins(
    rows: DataFrame, bucketizer: Bucketizer, *group_cols: str
) -> DataFrame:
    """Group rows by their bins, ``target`` and ``group_cols``, storing counts in `WEIGHT_COLUMN`."""
    # Clear the categorical metadata set by Bucketizer so that trees split bins as ordered values.
    bin_cols = (
        col(name).cast("int").alias(name, metadata={})
        for name in bucketizer.getOutputCols()
    )
    return (
        bucketizer.transform(rows)
        .groupBy(*bin_cols, "target", *group_cols)
        .agg(count("*").alias(WEIGHT_COLUMN))
    )
