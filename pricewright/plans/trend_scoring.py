"""Predict next-bar direction with the latest production candidate model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricewright.models.registry import Candidate
from pricewright.models.trend import predict
from pricewright.operators.features import get_latest_features, build_request_features
from pricewright.sources.store import Partitioning, TableSpec

# Log of every prediction and rejected request, with the run id of the serving model.
PREDICTIONS = TableSpec(
    "answers",
    "request_id bigint, received_at timestamp, status string, symbol string, open_time timestamp, "
    "close double, sma_10 double, sma_30 double, rsi double, prediction int, "
    "prediction_meaning string, run_id string",
    Partitioning.by_month_of_time("received_at"),
)


def score_latest(candidate: Candidate, bars: DataFrame) -> DataFrame:
    """Predict each symbol's next-bar direction from its `get_latest_features` row."""
    return _score_with_candidate(candidate, get_latest_features(bars))


def score_requests(candidate: Candidate, requests: DataFrame) -> DataFrame:
    """Return one row per request: a prediction if it is valid, otherwise only its status."""
    return _score_with_candidate(candidate, build_request_features(requests))


def _score_with_candidate(candidate: Candidate, features_df: DataFrame) -> DataFrame:
    run_cols = {"run_id": lit(candidate.run_id), "run_name": lit(candidate.run_name)}
    return predict(candidate.model, features_df).withColumns(run_cols)
