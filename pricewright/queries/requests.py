"""Queries for prediction request validation, features, training-serving skew and drift."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import features, monitoring
from pricewright.plans.trend_training import split_features
from pricewright.queries.snapshot import load_bars
from pricewright.sources.inputs import load
from pricewright.sources.requests import parse_requests


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated requests with their validation status: ok or the rejection reason."""
    parsed_df = parse_requests(load(spark, data_dir, "score_requests"))
    return parsed_df.select(
        "request_id", "status", "bar_count", "first_bad_idx"
    ).distinct()


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a feature row for each valid request from the bars in its payload."""
    return _load_valid_requests(spark, data_dir).drop("symbol", "received_at", "status")


def serving_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid request's indicators with the training values for the same bar."""
    history_df = features.build_feature_rows(load_bars(spark, data_dir))
    return monitoring.compute_serving_skew(
        _load_valid_requests(spark, data_dir), history_df
    )


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's range and quantiles in the training set, test set and requests."""
    history_df = split_features(load_bars(spark, data_dir))
    return monitoring.compute_feature_drift(
        history_df, _load_valid_requests(spark, data_dir)
    )


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_request_features(
        load(spark, data_dir, "score_requests")
    ).filter("status = 'ok'")
