"""Streaming ingestion jobs. Each micro-batch runs the corresponding idempotent batch job."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from pricewright.plans.bar_refresh import merge_pages
from pricewright.plans.bulletin_load import BulletinLoad, Mode, get_pending_files
from pricewright.plans.price_sync import sync_prices
from pricewright.plans.tables import FILE_LEDGER
from pricewright.schemas import INPUT_SCHEMAS, column_names
from pricewright.sources.paths import SharedPath
from pricewright.sources.store import Store
from pricewright.streaming.feeds import Feed, start_stream

# A file arrival notification, sent by an object store or written by `watch_landing`.
ARRIVALS_SCHEMA = "file_name string, modified_at timestamp"


def stream_pages(store: Store, feed: Feed) -> StreamingQuery:
    """Start a stream that merges kline pages into the bar table."""

    def process_batch(pages: DataFrame, _: int) -> None:
        merge_pages(store, pages)

    return start_stream(
        store, "pages", feed, INPUT_SCHEMAS["kline_pages"], process_batch
    )


def stream_responses(store: Store, feed: Feed) -> StreamingQuery:
    """Start a stream that syncs price responses to the city price table."""

    def process_batch(responses: DataFrame, _: int) -> None:
        sync_prices(store, responses)

    return start_stream(
        store, "responses", feed, INPUT_SCHEMAS["price_responses"], process_batch
    )


def stream_arrivals(job: BulletinLoad, feed: Feed) -> StreamingQuery:
    """Load each bulletin once from a stream of file notifications, in arrival order.

    Files already in the ledger before the stream first started are skipped, regardless of
    status. Later files left in the processing state by an interrupted run are resumed.
    """
    is_preexisting = col("id") <= _get_initial_max_ledger_id(job.store)

    def process_batch(notifications: DataFrame, _: int) -> None:
        ledger = job.store.read(FILE_LEDGER)
        files = (
            notifications.groupBy("file_name")
            .agg(expr("unix_micros(min(modified_at)) AS arrival"))
            .join(ledger.filter(is_preexisting), "file_name", "left_anti")
        )
        job.run(Mode.REPEAT, files)

    return start_stream(job.store, "bulletins", feed, ARRIVALS_SCHEMA, process_batch)


def watch_landing(job: BulletinLoad, feed: Feed) -> None:
    """Run `stream_arrivals` using directory listing, for a landing folder without notifications.

    Blocks until the landed files are loaded or, if the feed polls, until the stream is stopped.
    """

    def publish_notifications() -> None:
        landed_files = job.landing.list_files(job.store.spark)
        pending_files = get_pending_files(
            landed_files, job.store.read(FILE_LEDGER)
        ).select(*column_names(ARRIVALS_SCHEMA))
        if not pending_files.isEmpty():
            feed.deliver(pending_files)

    publish_notifications()
    stream = stream_arrivals(job, feed)
    while feed.poll_every and stream.isActive:
        time.sleep(feed.poll_every.total_seconds())
        publish_notifications()
    stream.awaitTermination()


def _get_initial_max_ledger_id(store: Store) -> int:
    """Return the maximum ledger id as of the first call, persisted in a marker file's name."""
    marker_dir = SharedPath(store.spark, store.path("checkpoints/bulletins_after_id"))
    if not marker_dir.entries("*.id"):
        (marker_dir / f"{store.table(FILE_LEDGER).greatest('id')}.id").touch()
    return min(int(name.removesuffix(".id")) for name in marker_dir.entries("*.id"))
