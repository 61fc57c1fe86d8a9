"""Queries for exchange kline pages, bar history and derived features."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewright.operators import features, monitoring
from pricewright.operators.bars import daily_candles, series_quality
from pricewright.operators.indicators import RESUME_COLUMNS, with_indicators
from pricewright.plans import bar_refresh, feature_table
from pricewright.plans.trend_training import split_feature_keys
from pricewright.queries.snapshot import load_bars, create_store
from pricewright.session import new_workspace_path
from pricewright.sources import klines
from pricewright.sources.exchange import (
    read_bars_csv,
    read_symbol_folders,
    write_symbol_csvs,
)
from pricewright.sources.inputs import load

FEATURE_CUTOFF = datetime(2025, 6, 28, tzinfo=UTC)


def decode_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid klines from every page into typed rows with all twelve fields."""
    return klines.decode(load(spark, data_dir, "kline_pages"))


def audit_kline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's status to identify pages that need to be refetched."""
    return klines.audit_pages(load(spark, data_dir, "kline_pages"))


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars from all pages to a CSV folder and read them back."""
    output_dir = new_workspace_path(spark)
    bar_refresh.refresh_bars(load(spark, data_dir, "kline_pages"), output_dir)
    return read_bars_csv(spark, output_dir)


def exchange_symbol_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's bars as CSV without a symbol column and read them back."""
    output_dir = new_workspace_path(spark)
    return read_symbol_folders(
        output_dir, write_symbol_csvs(load_bars(spark, data_dir), output_dir)
    )


def refresh_bars_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pages into the stored history and return it with each bar's origin."""
    store = create_store(spark)
    bar_refresh.load_history(store, load(spark, data_dir, "bars"))
    bar_refresh.merge_pages(store, load(spark, data_dir, "kline_pages"))
    return bar_refresh.read_bar_history(store)


def bar_series_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gaps and duplicate, revised, late and invalid bars per symbol."""
    return series_quality(load(spark, data_dir, "bars"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its 10-bar and 30-bar simple moving averages."""
    return features.compute_moving_averages(load_bars(spark, data_dir))


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's relative strength index (RSI) over its symbol's full history."""
    return features.compute_rsi(load_bars(spark, data_dir))


def next_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each bar with the next one and label whether the next close is higher."""
    return features.compute_next_bar_labels(load_bars(spark, data_dir))


def indicator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the direction model's training table: eight features and a label per bar."""
    return features.build_feature_rows(load_bars(spark, data_dir))


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete feature row for each symbol with enough history to score."""
    return features.get_latest_features(load_bars(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature row to train or test, holding out the latest 20% per symbol."""
    return split_feature_keys(load_bars(spark, data_dir))


def daily_bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bars into daily candles and compute indicators on their closes."""
    candles = daily_candles(load_bars(spark, data_dir))
    return with_indicators(candles, ["symbol"], "bar_date", "close").drop(
        "target", *RESUME_COLUMNS
    )


def rsi_warmup_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the RSI error caused by limiting the history to 31, 60 or 120 bars."""
    return monitoring.compute_warm_up_error(load_bars(spark, data_dir))


def update_features_incremental(
    spark: SparkSession, data_dir: str, cut_off: datetime = FEATURE_CUTOFF
) -> DataFrame:
    """Build the feature table as of the cutoff, apply later rows incrementally, and return it."""
    store = create_store(spark)
    bar_versions = load(spark, data_dir, "bars")
    feature_table.update_features(
        store, bar_versions.filter(col("received_at") < cut_off)
    )
    feature_table.update_features(
        store, bar_versions.filter(col("received_at") >= cut_off)
    )
    return feature_table.read_features(store)
