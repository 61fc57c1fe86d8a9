"""Parquet file stream sources and helpers for running streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from pricewright.session import new_workspace_path
from pricewright.sources.paths import SharedPath
from pricewright.sources.store import Store


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads Parquet files as they arrive in a directory.

    Attributes:
        folder: The input directory.
        poll_every: The trigger interval. If None, the query stops after processing available files.
        max_batch_bytes: The maximum input size of a micro-batch.
    """

    folder: str
    poll_every: timedelta | None = None
    max_batch_bytes: int = 64 << 30

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        SharedPath(spark, self.folder).make_folder()
        # Use a very large maxFileAge so that old files copied in late are never skipped.
        options = {"maxBytesPerTrigger": self.max_batch_bytes, "maxFileAge": "36500d"}
        return spark.readStream.schema(schema).options(**options).parquet(self.folder)

    def deliver(self, df: DataFrame) -> None:
        df.write.parquet(self.folder, mode="append")


def start_stream(
    store: Store,
    name: str,
    source: Feed,
    schema: str,
    handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``handler``.

    The checkpoint is kept in the store. The last batch may be reprocessed after a restart, so
    ``handler`` must be idempotent.
    """

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming disables adaptive query execution, but the batch jobs need it for skewed keys.
        batch_df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        handler(batch_df, batch_id)

    trigger = {"availableNow": True}
    if source.poll_every is not None:
        trigger = {"processingTime": f"{source.poll_every.total_seconds()} seconds"}
    return (
        source.read(store.spark, schema)
        .writeStream.foreachBatch(process_batch_with_aqe)
        .option("checkpointLocation", store.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )


def replay(
    df: DataFrame,
    sort_key: Column,
    start_query: Callable[[Feed], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay a stored table through a streaming query, e.g. for a backfill.

    Rows are delivered in chunks of similar size, ordered by the numeric ``sort_key``. After each
    chunk, the query restarts from its checkpoint and runs until it has caught up.
    """
    source = Feed(new_workspace_path(df.sparkSession))
    quantiles = [chunk / num_chunks for chunk in range(1, num_chunks + 1)]
    upper_bounds = (
        df.select(percentile_approx(sort_key, quantiles)).collect()[0][0] or []
    )
    boundaries = sorted(set(upper_bounds))[:-1]
    chunk_expr = sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    for chunk in range(len(boundaries) + 1):
        source.deliver(df.filter(chunk_expr == chunk))
        start_query(source).awaitTermination()
