"""Input monitoring for the direction model, and the baselines that it must outperform."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, inline, lit

from pricewright.functions.dates import utc_date
from pricewright.functions.smoothing import IndicatorPeriods
from pricewright.operators.features import FEATURES, compute_bar_indicators
from pricewright.operators.keyed import join_lookup
from pricewright.operators.sketches import estimate_value_ranges
from pricewright.schemas import BAR_KEY
from pricewright.session import materialize
from pricewright.sources.requests import STATUSES

# RSI values that differ by more than this many points count as a mismatch.
RSI_TOLERANCE = 1

# When each rule predicts a rise. Rounding keeps floating-point noise from flipping it at RSI 50.
BASELINE_RULES = {
    "always_up": "true",
    "last_move": "close > open",
    "rsi_reversal": "round(rsi, 6) < 50",
}


def compute_baseline_accuracy(test_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix and accuracy of each of the `BASELINE_RULES` per symbol."""
    rule_entries = ", ".join(
        f"'{name}', {condition}" for name, condition in BASELINE_RULES.items()
    )
    return (
        test_df.selectExpr(
            "symbol", "target", f"explode(map({rule_entries})) AS (rule, up)"
        )
        .groupBy("symbol", "rule")
        .agg(
            expr("count(*) AS test_rows"),
            expr("count_if(up AND target = 1) AS true_up"),
            expr("count_if(up AND target = 0) AS false_up"),
            expr("count_if(NOT up AND target = 0) AS true_down"),
            expr("count_if(NOT up AND target = 1) AS false_down"),
        )
        .withColumn("accuracy", expr("(true_up + true_down) / test_rows"))
    )


def evaluate_predictions(
    responses_df: DataFrame, labels_df: DataFrame, training_keys_df: DataFrame
) -> DataFrame:
    """Evaluate each stored prediction against the close that followed its request's last bar.

    ``outcome`` is 1 if that close exceeds the request's close, and null until a next bar exists.
    ``seen_in_training`` flags the bars that the model was trained on, which inflate its accuracy.
    """
    predictions_df = responses_df.filter("prediction IS NOT NULL")
    # Requests reference few bars, so filter to those before joining labels to training keys.
    requested_keys_df = materialize(
        predictions_df.select(*BAR_KEY).distinct().toDF("_symbol", "_open_time")
    )
    join_condition = expr("open_time <=> _open_time AND symbol <=> _symbol")
    labels_df, seen_df = (
        df.join(requested_keys_df, join_condition, "left_semi")
        for df in (labels_df, training_keys_df)
    )
    seen_df = seen_df.select(*BAR_KEY, lit(True).alias("seen"))
    actuals_df = labels_df.select(*BAR_KEY, "next_close").join(
        seen_df, list(BAR_KEY), "left"
    )
    return join_lookup(predictions_df, actuals_df, BAR_KEY).selectExpr(
        "request_id",
        *BAR_KEY,
        "close",
        "prediction",
        "next_close",
        "int(next_close > close) AS outcome",
        "prediction = outcome AS correct",
        "seen IS NOT NULL AS seen_in_training",
    )


def compute_serving_skew(requests_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compare the features of valid requests with the full-history features of the same bar."""
    history_features_df = history_df.selectExpr(
        *BAR_KEY, "sma_30 AS history_sma_30", "rsi AS history_rsi"
    )
    return join_lookup(requests_df, history_features_df, BAR_KEY).selectExpr(
        "request_id",
        "symbol",
        "bar_count",
        "open_time",
        "sma_30 AS request_sma_30",
        "history_sma_30",
        "rsi AS request_rsi",
        "history_rsi",
        f"abs(rsi - history_rsi) > {RSI_TOLERANCE} AS skewed",
    )


def compute_warm_up_error(
    bars_df: DataFrame, lookbacks: Sequence[int] = (31, 60, 120)
) -> DataFrame:
    """Measure the RSI error of each lookback length against the full-history RSI."""
    periods = IndicatorPeriods(sma=(), short_histories=tuple(lookbacks))
    summary_exprs = (
        f"""struct({lookback} AS history_bars,
                   count(rsi_{lookback}) AS compared_bars,
                   avg(abs(rsi_{lookback} - rsi)) AS mean_error,
                   max(abs(rsi_{lookback} - rsi)) AS max_error,
                   count_if(abs(rsi_{lookback} - rsi) > {RSI_TOLERANCE}) AS bars_off)"""
        for lookback in lookbacks
    )
    return (
        compute_bar_indicators(bars_df.select(*BAR_KEY, "close"), periods)
        .agg(array(*map(expr, summary_exprs)).alias("summaries"))
        .select(inline("summaries"))
    )


def compute_feature_drift(split_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Summarize each feature's distribution in train, test and requests, across all symbols."""
    combined_df = split_df.selectExpr("split AS population", *FEATURES).union(
        requests_df.selectExpr("'requests'", *FEATURES)
    )
    unpivoted_df = combined_df.unpivot("population", FEATURES, "feature", "value")
    return estimate_value_ranges(unpivoted_df, ["population", "feature"], "value")


def count_daily_requests(requests_df: DataFrame) -> DataFrame:
    """Count distinct, validated requests per UTC day, in total and by status."""
    return requests_df.groupBy(utc_date("received_at").alias("request_date")).agg(
        count("*").alias("requests"),
        *(expr(f"count_if(status = '{status}') AS {status}") for status in STATUSES),
    )
