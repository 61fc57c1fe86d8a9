"""Queries for the trend model: hyperparameter tuning, backtesting and scoring."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from pricewright.models import search
from pricewright.models.registry import Registry, Run
from pricewright.operators import monitoring
from pricewright.operators.features import (
    INDICATORS,
    build_feature_rows,
    compute_next_bar_labels,
)
from pricewright.operators.price_reports import CITY_SERIES, compute_price_indicators
from pricewright.operators.splits import IS_TEST, IS_TRAIN, chronological_split
from pricewright.plans import trend_scoring, trend_training
from pricewright.plans.bar_refresh import refresh_bars
from pricewright.plans.symbol_models import backtest_symbol_models
from pricewright.plans.trend_training import (
    FULL_STUDY,
    TREND_EXPERIMENT,
    Study,
    split_feature_keys,
    split_features,
)
from pricewright.queries.snapshot import (
    load_bars,
    create_store,
    create_registry_with_candidate,
)
from pricewright.schemas import BAR_KEY, CITY_PRICE_KEY
from pricewright.session import Scratch, create_local_dataframe, new_workspace_path
from pricewright.sources.exchange import read_bars_csv, write_bars_csv
from pricewright.sources.inputs import load

PREDICTION_COLUMNS = ("prediction", "prediction_meaning")


def train_trend_model(
    spark: SparkSession, data_dir: str, study: Study = FULL_STUDY
) -> DataFrame:
    """Tune on a CSV export of the bars, refit and tag the best model, and return the runs."""
    csv_dir = new_workspace_path(spark)
    write_bars_csv(load_bars(spark, data_dir), csv_dir)
    registry = Registry(create_store(spark))
    return trend_training.tune_and_train(registry, read_bars_csv(spark, csv_dir), study)


def adaptive_trend_search(
    spark: SparkSession, data_dir: str, space: search.SearchSpace = search.FULL_SPACE
) -> DataFrame:
    """Tune in rounds guided by earlier trials and return all trials with the best one flagged.

    Trials use early stopping, so ``trees`` is the number actually used out of ``n_estimators``.
    """
    with Scratch(spark) as scratch:
        features_df = scratch.keep(split_features(load_bars(spark, data_dir)))
        rounds = search.adaptive_search(
            search.Holdout(features_df, stop_early=True), space
        )
    best_trial = search.best_trial(
        [trial for round_trials in rounds for trial in round_trials]
    )
    report = [
        {
            "trial": trial.number,
            "wave": round_index,
            **asdict(trial.settings),
            "trees": trial.trees,
            "accuracy": trial.accuracy,
            "is_best": trial is best_trial,
        }
        for round_index, round_trials in enumerate(rounds)
        for trial in round_trials
    ]
    schema = (
        "trial int, wave int, n_estimators int, max_depth int, learning_rate double, "
        "subsample double, colsample_bytree double, trees int, accuracy double, is_best boolean"
    )
    return create_local_dataframe(spark, report, schema)


def fit_trend_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model on the training period and return predictions for all held-out bars."""
    features_df = split_features(load_bars(spark, data_dir))
    predictions_df = trend_training.backtest(Registry(create_store(spark)), features_df)
    return predictions_df.select(*BAR_KEY, "target", "up_probability", "prediction")


def per_symbol_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per symbol and return predictions for all held-out bars."""
    features_df = split_features(load_bars(spark, data_dir))
    predictions_df = backtest_symbol_models(Registry(create_store(spark)), features_df)
    return predictions_df.select(*BAR_KEY, "train_rows", "target", "prediction")


def walk_forward_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold accuracy from walk-forward validation with an expanding training window."""
    return trend_training.run_walk_forward_validation(load_bars(spark, data_dir))


def trend_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of three naive baselines on each symbol's holdout set."""
    return monitoring.compute_baseline_accuracy(
        split_features(load_bars(spark, data_dir)).filter(IS_TEST)
    )


def commodity_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trend model on food prices and return its holdout predictions."""
    prices_df = compute_price_indicators(load(spark, data_dir, "city_prices")).dropna(
        subset=INDICATORS
    )
    predictions_df = trend_training.backtest(
        Registry(create_store(spark)),
        chronological_split(prices_df, CITY_SERIES),
        experiment="food_price_direction",
        features=("average_price", *INDICATORS),
    )
    return predictions_df.select(*CITY_PRICE_KEY, "target", "prediction")


def score_latest_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register two successive candidates and predict each symbol's direction with the latest."""
    registry = Registry(create_store(spark))
    bars_df = load_bars(spark, data_dir)
    with Scratch(spark) as scratch:
        features_df = scratch.keep(split_features(bars_df))
        for run_name, train_df in (
            ("older", features_df.filter(IS_TRAIN)),
            ("newer", features_df),
        ):
            trend_training.train_candidate(
                registry, train_df, run=Run(TREND_EXPERIMENT, run_name)
            )
    scored_df = trend_scoring.score_latest(
        registry.load_candidate(TREND_EXPERIMENT), bars_df
    )
    return scored_df.select(*BAR_KEY, "close", "rsi", "run_name", *PREDICTION_COLUMNS)


def score_trend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a candidate, score valid requests with it and reject the rest."""
    registry = create_registry_with_candidate(
        build_feature_rows(load_bars(spark, data_dir))
    )
    requests_df = load(spark, data_dir, "score_requests")
    scored_df = trend_scoring.score_requests(
        registry.load_candidate(TREND_EXPERIMENT), requests_df
    )
    return scored_df.select(
        "request_id", "status", "open_time", *INDICATORS, *PREDICTION_COLUMNS
    )


def monitor_served_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests, store the predictions and evaluate them against next-bar labels."""
    bars_df = load_bars(spark, data_dir)
    requests_df = load(spark, data_dir, "score_requests")
    registry = create_registry_with_candidate(split_features(bars_df).filter(IS_TRAIN))
    predictions_table = registry.store.table(trend_scoring.PREDICTIONS)
    scored_df = trend_scoring.score_requests(
        registry.load_candidate(TREND_EXPERIMENT), requests_df
    )
    predictions_table.insert_absent(scored_df, ["request_id"])
    train_keys_df = split_feature_keys(bars_df).filter(IS_TRAIN)
    return monitoring.evaluate_predictions(
        predictions_table.read(), compute_next_bar_labels(bars_df), train_keys_df
    )


def refresh_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw pages, train and score each symbol, passing data between stages via storage."""
    csv_dir = new_workspace_path(spark)
    refresh_bars(load(spark, data_dir, "kline_pages"), csv_dir)
    registry = create_registry_with_candidate(
        build_feature_rows(read_bars_csv(spark, csv_dir))
    )
    candidate = registry.load_candidate(TREND_EXPERIMENT)
    scored_df = trend_scoring.score_latest(candidate, read_bars_csv(spark, csv_dir))
    return scored_df.select(
        "symbol", "bar_count", "open_time", "close", *INDICATORS, *PREDICTION_COLUMNS
    )
