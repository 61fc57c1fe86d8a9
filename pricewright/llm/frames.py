"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

# With a few numeric columns per row, the broadcast hash table stays well under 100 MB.
BROADCAST_ROWS = 1_000_000


def text_or_empty(column: str | Column) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def row_fingerprint(id_column: str, text_column: str) -> Column:
    """Return a 128-bit key for joining results back to rows, even with null or duplicate ids."""
    hashes = xxhash64(id_column).alias("id"), xxhash64(text_column).alias("text")
    return struct(*hashes).alias("address")


def pack_with_fingerprint(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Nest each document in a ``row`` struct to avoid name collisions, and add its fingerprint."""
    return docs.select(
        struct("*").alias("row"), row_fingerprint(id_column, text_column)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of fixed-width rows if it is small enough.

    Above `BROADCAST_ROWS` the join shuffles both sides, with the same result.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
