"""Streaming jobs that score and monitor prediction requests.

A redelivered request repeats the whole row, including its timestamp. However late it arrives, it
can be deduplicated against that time range of the output table, so no unbounded state is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from pricewright.models.registry import Registry
from pricewright.operators.monitoring import count_daily_requests
from pricewright.plans.trend_scoring import PREDICTIONS, score_requests
from pricewright.plans.trend_training import TREND_EXPERIMENT
from pricewright.schemas import INPUT_SCHEMAS
from pricewright.session import Scratch
from pricewright.sources.requests import STATUSES, parse_requests
from pricewright.sources.store import Store, TableSpec
from pricewright.streaming.feeds import Feed, start_stream

_REQUEST_SCHEMA = "request_id bigint, received_at timestamp, status string"
_SECONDS_PER_DAY = 86_400

SEEN_REQUESTS = TableSpec("seen_requests", _REQUEST_SCHEMA, PREDICTIONS.partitioning)
REQUEST_HEALTH = TableSpec(
    "request_health",
    "request_date date, requests bigint, "
    + ", ".join(f"{status} bigint" for status in STATUSES),
)


def serve_requests(
    store: Store, feed: Feed, experiment: str = TREND_EXPERIMENT
) -> StreamingQuery:
    """Write a prediction or rejection per request to `PREDICTIONS`. Requires a candidate model."""
    candidate = Registry(store).load_candidate(experiment)

    def process_batch(requests: DataFrame, _: int) -> None:
        _append_new_requests(store, PREDICTIONS, score_requests(candidate, requests))

    return start_stream(
        store, PREDICTIONS.name, feed, INPUT_SCHEMAS["score_requests"], process_batch
    )


def monitor_requests(store: Store, feed: Feed) -> StreamingQuery:
    """Start a stream that upserts daily request counts by status into `REQUEST_HEALTH`."""
    health_table = store.table(REQUEST_HEALTH)

    def process_batch(requests: DataFrame, _: int) -> None:
        statuses = parse_requests(requests).select(*SEEN_REQUESTS.columns).distinct()
        stored_requests = _append_new_requests(store, SEEN_REQUESTS, statuses)
        health_table.upsert(count_daily_requests(stored_requests), ["request_date"])

    return start_stream(
        store, REQUEST_HEALTH.name, feed, INPUT_SCHEMAS["score_requests"], process_batch
    )


def _append_new_requests(
    store: Store, spec: TableSpec, requests: DataFrame
) -> DataFrame:
    """Append requests not yet stored and return all stored rows in the batch's date range."""
    table = store.table(spec)
    epoch_day = f"floor(unix_seconds(received_at) / {_SECONDS_PER_DAY})"
    with Scratch(store.spark) as scratch:
        requests, bounds = scratch.keep_and_measure(
            requests,
            months=spec.partitions,
            start=f"min({epoch_day}) * {_SECONDS_PER_DAY}",
            end=f"(max({epoch_day}) + 1) * {_SECONDS_PER_DAY}",
        )
        start, end = (timestamp_seconds(lit(bounds[name])) for name in ("start", "end"))
        in_date_range = (col("received_at") >= start) & (col("received_at") < end)
        existing_requests = table.read(bounds["months"]).filter(in_date_range)
        table.append(requests.join(existing_requests, "request_id", "left_anti"))
    return table.read(bounds["months"]).filter(in_date_range)
