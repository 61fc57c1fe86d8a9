"""Tests for the trend model queries: exact rows and counts, and holdout accuracy."""

from collections import Counter, defaultdict
from dataclasses import asdict
from statistics import mean

import pytest

from pricewright.models.search import FULL_SPACE, SearchSpace
from pricewright.plans.trend_training import Study
from pricewright.queries import bars_sql, reports_sql, streams, trend
from pricewright.schemas import BAR_KEY, CITY_PRICE_KEY
from tests.support import plain_market as plain
from tests.support.snapshot import assert_same_rows, select_columns

PREDICTION_LABELS = {1: "Trend Up", 0: "Trend Down", None: None}


@pytest.fixture(scope="module")
def features(snapshot):
    return sorted(
        snapshot.sql(bars_sql.SPLIT_FEATURES), key=lambda row: row["open_time"]
    )


@pytest.fixture(scope="module")
def held_out(features):
    return [row for row in features if row["split"] == "test"]


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return list(groups.values())


def compute_baseline_accuracy(rows):
    """Return the accuracy of a baseline that predicts a rise exactly when RSI is below 50."""
    return mean((row["rsi"] < 50) == row["target"] for row in rows)


def assert_backtest(predictions, expected, columns, margin):
    assert_same_rows(
        select_columns(predictions, *columns, "target"),
        select_columns(expected, *columns, "target"),
    )
    accuracy = mean(row["prediction"] == row["target"] for row in predictions)
    assert accuracy >= compute_baseline_accuracy(expected) - margin


def assert_score_responses(responses, expected):
    columns = responses[0].keys() - {"prediction", "prediction_meaning"}
    assert_same_rows(
        select_columns(responses, *columns), select_columns(expected, *columns)
    )
    for response in responses:
        assert (
            response["prediction_meaning"] == PREDICTION_LABELS[response["prediction"]]
        )
        assert (response["prediction"] is None) == (response["rsi"] is None)
    scored = [response for response in responses if response["prediction"] is not None]
    assert (
        mean(response["prediction"] == (response["rsi"] < 50) for response in scored)
        >= 0.7
    )


def assert_within_search_space(trials, space=FULL_SPACE):
    for name, (low, high) in asdict(space).items():
        assert all(low <= trial[name] <= high for trial in trials)
    assert len(group_rows(trials, *asdict(FULL_SPACE))) == len(trials)


def test_tuning_refits_final_model_with_best_params(
    snapshot, features, held_out, request
):
    is_full_study = request.config.getoption("--full-study", False)
    space = FULL_SPACE if is_full_study else SearchSpace(n_estimators=(5, 50))
    recorded_runs = snapshot.run(trend.train_trend_model, study=Study(space=space))
    runs_by_name = {run["run_name"]: run for run in recorded_runs}
    trials = [runs_by_name.pop(f"trial_{number}") for number in range(15)]
    best_trial = max(trials, key=lambda trial: trial["accuracy"])

    assert_within_search_space(trials, space)
    sizes = {
        (trial["fit_rows"], trial["scored_rows"], trial["model_type"])
        for trial in trials
    }
    assert sizes == {(len(features) - len(held_out), len(held_out), None)}
    assert best_trial["accuracy"] >= compute_baseline_accuracy(held_out) - 0.05
    [final_run] = runs_by_name.values()
    assert select_columns([final_run], *asdict(FULL_SPACE)) == select_columns(
        [best_trial], *asdict(FULL_SPACE)
    )
    assert (final_run["run_name"], final_run["model_type"]) == (
        "final_model",
        "production_candidate",
    )
    assert final_run["fit_rows"] == final_run["scored_rows"] == len(features)
    assert final_run["accuracy"] >= compute_baseline_accuracy(features)


def test_adaptive_search(snapshot, held_out):
    trials = snapshot.run(trend.adaptive_trend_search)
    assert_within_search_space(trials)
    assert [len(wave) for wave in group_rows(trials, "wave")] == [5, 5, 5]
    [best_trial] = [trial for trial in trials if trial["is_best"]]
    assert best_trial["accuracy"] == max(trial["accuracy"] for trial in trials)
    assert best_trial["accuracy"] >= compute_baseline_accuracy(held_out) - 0.05


def test_classifier_backtest(snapshot, held_out):
    predictions = snapshot.run(trend.fit_trend_classifier)
    assert_backtest(predictions, held_out, BAR_KEY, margin=0.04)
    assert all(
        row["prediction"] == (0.5 < row["up_probability"] <= 1) for row in predictions
    )


def test_per_symbol_backtest(snapshot, features, held_out):
    train_counts = Counter(row["symbol"] for row in features if row["split"] == "train")
    expected = [
        row | {"train_rows": train_counts[row["symbol"]]}
        for row in held_out
        if train_counts[row["symbol"]]
    ]
    predictions = snapshot.run(trend.per_symbol_trend_models)
    assert_backtest(predictions, expected, (*BAR_KEY, "train_rows"), margin=0.07)


def test_commodity_price_backtest(snapshot):
    prices = snapshot.sql(reports_sql.COMMODITY_PRICE_INDICATORS)
    rows_after_warmup = sorted(
        (r for r in prices if r["sma_30"] is not None), key=lambda r: r["capture_date"]
    )
    series = group_rows(rows_after_warmup, "product_code", "city_name")
    expected = [row for rows in series for row in rows[-len(rows) // 5 :]]
    assert_backtest(
        snapshot.run(trend.commodity_trend_model), expected, CITY_PRICE_KEY, margin=0.04
    )


def test_walk_forward_validation(snapshot, features):
    rows_by_fold = defaultdict(list)
    for rows in group_rows(features, "symbol"):
        for index, row in enumerate(rows):
            rows_by_fold[5 * index // len(rows)].append(row)
    folds = snapshot.run(trend.walk_forward_accuracy)
    assert [fold["fold"] for fold in folds] == [1, 2, 3, 4]
    for fold in folds:
        test_rows = rows_by_fold[fold["fold"]]
        assert fold["train_rows"] == sum(
            len(rows_by_fold[i]) for i in range(fold["fold"])
        )
        assert fold["test_rows"] == len(test_rows)
        assert fold["up_rows"] == sum(row["target"] for row in test_rows)
        assert fold["accuracy"] >= compute_baseline_accuracy(test_rows) - 0.05


def test_scores_latest_bar_per_symbol(snapshot):
    expected = [
        row | {"run_name": "newer"} for row in snapshot.sql(bars_sql.LATEST_FEATURES)
    ]
    assert_score_responses(snapshot.run(trend.score_latest_trend), expected)


@pytest.mark.parametrize(
    "query", [trend.score_trend_requests, streams.stream_score_requests]
)
def test_request_scoring(snapshot, query):
    assert_score_responses(
        snapshot.run(query), plain.read_requests(snapshot.table("score_requests"))
    )


def test_streaming_predictions(snapshot):
    expected = snapshot.sql(bars_sql.FEATURES_OF_BARS_IN_TIME)
    assert_score_responses(snapshot.run(streams.stream_trend_predictions), expected)


def test_evaluates_served_predictions(snapshot, features):
    labels = snapshot.sql(bars_sql.NEXT_BAR_LABELS)
    next_close_by_key = {
        (row["symbol"], row["open_time"]): row["next_close"] for row in labels
    }
    train_keys = {
        (row["symbol"], row["open_time"]) for row in features if row["split"] == "train"
    }
    requests = plain.read_requests(snapshot.table("score_requests"))
    expected = select_columns(
        (r for r in requests if r["status"] == "ok"), "request_id", *BAR_KEY, "close"
    )
    for row in expected:
        key = row["symbol"], row["open_time"]
        outcome = (
            None
            if next_close_by_key.get(key) is None
            else int(next_close_by_key[key] > row["close"])
        )
        row.update(
            next_close=next_close_by_key.get(key),
            outcome=outcome,
            seen_in_training=key in train_keys,
        )

    actual = snapshot.run(trend.monitor_served_predictions)

    assert_same_rows(select_columns(actual, *expected[0]), expected)
    for row in actual:
        assert row["correct"] == {None: None, row["prediction"]: True}.get(
            row["outcome"], False
        )


def test_end_to_end_from_kline_pages_to_predictions(snapshot):
    bars = sorted(
        plain.extract_bars(snapshot.table("kline_pages")), key=lambda r: r["open_time"]
    )
    expected = [
        rows[-1]
        | plain.compute_indicators([row["close"] for row in rows])[-1]
        | {"bar_count": len(rows)}
        for rows in group_rows(bars, "symbol")
        if len(rows) >= 31
    ]
    assert_score_responses(snapshot.run(trend.refresh_train_score), expected)
