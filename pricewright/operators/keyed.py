"""Per-key operators that stay parallel when the data is heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, max_by, pmod, row_number, struct, xxhash64

BUCKETS_PER_PARTITION = 8


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by ``order_cols``.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_latest.*")
        .select(*df.columns)
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``key_cols`` with null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle, which is not the case for a table that was just aggregated by the same key.
    Wrapping the join key in a struct forces a separate shuffle on that side.
    """
    join_key = struct(*key_cols)
    keyed_lookup_df = lookup_df.withColumn("_key", join_key).drop(*key_cols)
    return (
        df.withColumn("_key", join_key).join(keyed_lookup_df, "_key", how).drop("_key")
    )


def assign_ids(df: DataFrame, key_cols: Sequence[str], above: int) -> DataFrame:
    """Assign each row a unique ``id`` greater than ``above``, in one pass and with no global sort.

    Rows are bucketed by a hash of ``key_cols``, which must uniquely identify them, and ids are
    interleaved across buckets. Buckets fill evenly, so there are few gaps, and a retried task
    assigns the same ids.
    """
    num_buckets = BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_index = (
        row_number().over(Window.partitionBy("_lane").orderBy(*key_cols)).cast("bigint")
        - 1
    )
    return (
        df.withColumn("_lane", pmod(xxhash64(*key_cols), lit(num_buckets)))
        .withColumn("id", row_index * num_buckets + col("_lane") + (above + 1))
        .drop("_lane")
    )
