"""Streaming queries that replay a snapshot table in micro-batches, restarting between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from pricewright.operators.features import (
    FEATURE_ROW_COLUMNS,
    INDICATORS,
    build_feature_rows,
)
from pricewright.operators.splits import IS_TRAIN
from pricewright.plans.bar_refresh import read_bar_history
from pricewright.plans.price_sync import read_prices
from pricewright.plans.tables import CITY_PRICES, WHOLESALE_PRICES
from pricewright.plans.trend_scoring import PREDICTIONS
from pricewright.plans.trend_training import TREND_EXPERIMENT, split_features
from pricewright.queries import snapshot
from pricewright.queries.trend import PREDICTION_COLUMNS
from pricewright.schemas import BAR_KEY
from pricewright.sources.inputs import load
from pricewright.streaming import ingestion, requests
from pricewright.streaming.features import FeatureStream
from pricewright.streaming.feeds import replay

# Each replayed batch spans years of bars, so daily partitions would be too fine-grained.
_REPLAY_DAYS = 90


def stream_kline_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream kline pages in ID order into an empty bar table and return the table."""
    store = snapshot.create_store(spark)
    pages_df = load(spark, data_dir, "kline_pages")
    replay(pages_df, col("page_id"), partial(ingestion.stream_pages, store))
    return read_bar_history(store).drop("origin")


def stream_price_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream price responses in ID order into the price table and return the table."""
    store = snapshot.restore_store(spark, data_dir, CITY_PRICES)
    responses_df = load(spark, data_dir, "price_responses")
    replay(responses_df, col("response_id"), partial(ingestion.stream_responses, store))
    return read_prices(store)


def stream_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bulletins in arrival order and return the price table."""
    job = snapshot.restore_bulletin_job(spark, data_dir)
    arrivals_df = load(spark, data_dir, "landing_files").select(
        "file_name", "modified_at"
    )
    replay(
        arrivals_df,
        unix_seconds("modified_at"),
        partial(ingestion.stream_arrivals, job),
    )
    return job.store.read(WHOLESALE_PRICES)


def stream_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bars in arrival order and return the feature rows."""
    stream = FeatureStream(snapshot.create_store(spark), partition_days=_REPLAY_DAYS)
    replay(load(spark, data_dir, "bars"), unix_seconds("received_at"), stream.start)
    return stream.read().select(*FEATURE_ROW_COLUMNS)


def stream_trend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a candidate, stream bars in arrival order and return the predictions."""
    train_df = split_features(snapshot.load_bars(spark, data_dir)).filter(IS_TRAIN)
    store = snapshot.create_registry_with_candidate(train_df).store
    stream = FeatureStream(
        store, experiment=TREND_EXPERIMENT, partition_days=_REPLAY_DAYS
    )
    replay(load(spark, data_dir, "bars"), unix_seconds("received_at"), stream.start)
    return stream.read().select(*BAR_KEY, "close", *INDICATORS, *PREDICTION_COLUMNS)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a candidate, stream requests and return the predictions and rejections."""
    train_df = build_feature_rows(snapshot.load_bars(spark, data_dir))
    store = snapshot.create_registry_with_candidate(train_df).store
    requests_df = load(spark, data_dir, "score_requests")
    replay(
        requests_df,
        unix_seconds("received_at"),
        partial(requests.serve_requests, store),
    )
    return store.read(PREDICTIONS).select(
        "request_id", "status", "open_time", "rsi", *PREDICTION_COLUMNS
    )


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and return daily counts by status."""
    store = snapshot.create_store(spark)
    requests_df = load(spark, data_dir, "score_requests")
    replay(
        requests_df,
        unix_seconds("received_at"),
        partial(requests.monitor_requests, store),
    )
    return store.read(requests.REQUEST_HEALTH)
