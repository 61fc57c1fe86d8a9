"""Small test cases with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from pricewright.operators import monitoring, price_reports, runs
from pricewright.operators.bars import get_latest_bars, daily_candles, series_quality
from pricewright.operators.features import compute_moving_averages
from pricewright.plans.trend_training import split_feature_keys, split_features
from tests.support.odd_rows import DAY, HOUR, NOON, make_bar_rows
from tests.support.snapshot import create_df, collect_rows

FRIDAY, MONDAY, TUESDAY, THURSDAY = (date(2025, 7, day) for day in (4, 7, 8, 10))


def collect_sorted_tuples(df, *columns):
    return [
        tuple(row.values()) for row in collect_rows(df.select(*columns).sort(*columns))
    ]


@pytest.mark.parametrize("split", [split_feature_keys, split_features])
def test_splits_eleven_feature_rows_into_eight_train_and_three_test(spark, split):
    bars_df = create_df(
        spark,
        "bars",
        make_bar_rows("A", [None, *[1.0] * 40]) + make_bar_rows("B", [1.0] * 30),
    )
    expected = [
        ("A", NOON + (30 + n) * HOUR, "train" if n < 8 else "test") for n in range(11)
    ]
    expected.append(("B", NOON + 29 * HOUR, "test"))
    assert (
        collect_sorted_tuples(split(bars_df), "symbol", "open_time", "split")
        == expected
    )


def test_moving_average_window_spans_multiple_days(spark):
    closes = [1.0, 2.0, None, 6.0, 10.0, 20.0]
    bars_df = create_df(spark, "bars", make_bar_rows("A", closes, step=16 * HOUR))
    assert collect_sorted_tuples(
        compute_moving_averages(bars_df, (1, 3)), "sma_1", "sma_3"
    ) == [(1, None), (2, None), (6, 3), (10, 6), (20, 12)]


def test_series_quality_counts_each_issue_once(spark):
    first, second = make_bar_rows("A", [1.0, None])
    revised = (*first[:5], 1.5, 9.0, NOON + 5 * HOUR)
    late_after_gap = ("A", NOON + 30 * HOUR, 1.0, 0.4, 0.5, 1.0, 9.0, NOON + 55 * HOUR)
    raw_bars_df = create_df(
        spark, "bars", [first, first, revised, second, late_after_gap]
    )
    [metrics] = collect_rows(
        series_quality(raw_bars_df).drop("symbol", "first_open_time", "last_open_time")
    )
    assert (metrics.pop("raw_rows"), metrics.pop("bar_count")) == (5, 3)
    assert set(metrics.values()) == {1}


def test_daily_candle_ends_at_midnight_utc(spark):
    bars = [
        ("A", NOON, 5.0, 6.0, 4.0, 5.5, 1.0, NOON),
        ("A", NOON + 11 * HOUR, 5.5, 9.0, 5.0, 8.0, 2.0, NOON),
        ("A", NOON + 12 * HOUR, 8.0, 8.0, 1.0, 2.0, 4.0, NOON),
    ]
    candles_df = daily_candles(get_latest_bars(create_df(spark, "bars", bars)))
    assert collect_sorted_tuples(
        candles_df, "bar_date", "open", "high", "low", "close", "volume"
    ) == [
        (DAY, 5, 9, 4, 8, 3),
        (DAY + timedelta(days=1), 8, 8, 1, 2, 4),
    ]


def test_baseline_rule_accuracy(spark):
    schema = "symbol string, open double, close double, rsi double, target int"
    rows = [
        ("A", 1, 2, 30, 1),
        ("A", 2, 2, 40, 1),
        ("A", 1, 2, 50, 0),
        ("A", 3, 2, 20, 1),
    ]
    assert collect_sorted_tuples(
        monitoring.compute_baseline_accuracy(create_df(spark, schema, rows)),
        "rule",
        "accuracy",
    ) == [("always_up", 0.75), ("last_move", 0.25), ("rsi_reversal", 1)]


def test_indicators_for_strictly_increasing_prices(spark):
    days = [DAY + timedelta(days=n) for n in range(15)]
    prices = [
        (n, 1, "Papa", "Cali", day, Decimal(n + 1), NOON) for n, day in enumerate(days)
    ]
    superseded_row = (99, 1, "Papa", "Cali", days[-1], Decimal(0), NOON - HOUR)
    indicators_df = price_reports.compute_price_indicators(
        create_df(spark, "city_prices", [*prices, superseded_row])
    )
    assert collect_sorted_tuples(
        indicators_df, "capture_date", "sma_10", "sma_30", "rsi", "target"
    )[-2:] == [
        (days[-2], 9.5, None, None, 1),
        (days[-1], 10.5, None, 100, 0),
    ]


@pytest.fixture
def wholesale(spark):
    quotes = [
        (1, "Papa", FRIDAY, 100, None, "a.xls"),
        (2, "Papa", MONDAY, 110, 0.1, "b.xls"),
        (3, "Papa", TUESDAY, 99, 0.1, "c.xls"),
        (4, "Papa", THURSDAY, 99, 0.5, "d.xls"),
        (5, "Ajo", MONDAY, 7, None, "b.xls"),
    ]
    rows = [
        (n, name, "Cali", day, Decimal(price), variation, file)
        for n, name, day, price, variation, file in quotes
    ]
    return create_df(spark, "wholesale_prices", rows)


def test_variation_check_uses_previous_business_day_and_first_load(spark, wholesale):
    reloaded_rows = [(6, "Papa", "Cali", MONDAY, Decimal(500), 4.0, "again.xls")]
    prices_df = wholesale.union(create_df(spark, "wholesale_prices", reloaded_rows))
    variations_df = price_reports.check_variations(prices_df)
    assert collect_sorted_tuples(
        variations_df, "report_date", "implied_variation", "mismatch"
    ) == [(MONDAY, 0.1, False), (TUESDAY, -0.1, True), (THURSDAY, 0, None)]


def test_price_staleness_is_relative_to_latest_city_report(wholesale):
    latest_prices_df = price_reports.get_latest_wholesale_prices(wholesale)
    assert collect_sorted_tuples(
        latest_prices_df, "product_name", "price", "quoted_days", "days_stale"
    ) == [("Ajo", 7, 1, 3), ("Papa", 99, 4, 0)]


def test_source_reconciliation_reports_all_finding_types(spark, wholesale):
    service_rows = [
        (1, 1, "Papa", "Cali", FRIDAY, Decimal(100), NOON),
        (2, 1, "Papa", "Cali", MONDAY, Decimal(110), NOON),
        (3, 1, "Papa", "Cali", MONDAY, Decimal(115), NOON + HOUR),
        (4, 2, "Yuca", "Cali", THURSDAY, Decimal(3), NOON),
    ]
    tables = create_df(spark, "city_prices", service_rows), wholesale.filter("id <= 3")
    findings_df = price_reports.reconcile_sources(*tables)
    assert collect_sorted_tuples(
        findings_df, "price_date", "difference", "finding"
    ) == [
        (FRIDAY, 0, "equal"),
        (MONDAY, 5, "different"),
        (TUESDAY, None, "bulletin_only"),
        (THURSDAY, None, "service_only"),
    ]


def test_ledger_reconciliation_reports_all_finding_types(spark, wholesale):
    entries = [
        ("a.xls", "success", 1),
        ("b.xls", "success", 3),
        ("c.xls", "processing", None),
    ]
    ledger_rows = [
        (0, name, status, NOON, None, count, None) for name, status, count in entries
    ]
    findings_df = price_reports.reconcile_ledger(
        create_df(spark, "file_ledger", ledger_rows), wholesale
    )
    assert collect_sorted_tuples(
        findings_df, "file_name", "stored_rows", "finding"
    ) == [
        ("a.xls", 1, "consistent"),
        ("b.xls", 2, "count_mismatch"),
        ("c.xls", 1, "interrupted"),
        ("d.xls", 1, "unlogged"),
    ]


@pytest.fixture
def tracking(spark):
    """Return runs and log entries for four final models and three trials.

    Two final models share a start time, and the latest has its candidate tag cleared.
    """
    final_models = {
        "old": (0, "0.7"),
        "tie_a": (5, "0.6"),
        "tie_b": (5, "0.7"),
        "untagged": (9, "0.9"),
    }
    trials = {
        "t1": (1, "FINISHED", "0.6"),
        "t2": (0, "FINISHED", "0.6"),
        "t3": (2, "FAILED", "1"),
    }
    run_rows, log_entries = [], []
    for run_id, (hour, accuracy) in final_models.items():
        start = NOON + hour * HOUR
        run_rows.append(
            (
                run_id,
                "trend_A",
                "final_model",
                None,
                "FINISHED",
                start,
                start + HOUR,
                run_id,
            )
        )
        log_entries.append((run_id, "tag", "model_type", "production_candidate"))
        log_entries.append((run_id, "metric", "final_accuracy", accuracy))
    for run_id, (hour, status, accuracy) in trials.items():
        run_rows.append(
            (run_id, "trend_A", run_id, "study", status, NOON + hour * HOUR, None, None)
        )
        log_entries += [
            (run_id, "metric", "accuracy", accuracy),
            (run_id, "param", "max_depth", run_id[1]),
        ]
    log_entries.append(("untagged", "tag", "model_type", None))
    entry_rows = [
        (entry_id, *entry, NOON) for entry_id, entry in enumerate(log_entries)
    ]
    return create_df(spark, "model_runs", run_rows), create_df(
        spark, "run_entries", entry_rows
    )


def test_null_tag_overwrites_previous_value(tracking):
    [record] = runs.build_run_records(*tracking).filter("run_id = 'untagged'").collect()
    assert (record.tags, record.metrics) == (
        {"model_type": None},
        {"final_accuracy": 0.9},
    )


def test_latest_candidate_breaks_ties_by_lowest_run_id(tracking):
    assert collect_sorted_tuples(
        runs.get_latest_candidates(*tracking), "candidates", "run_id"
    ) == [(3, "tie_a")]


def test_best_finished_trial_breaks_ties_by_earliest_start(tracking):
    best_trials_df = runs.get_best_trials(*tracking)
    assert collect_sorted_tuples(
        best_trials_df, "trials", "scored_trials", "best_run_id", "max_depth"
    ) == [(3, 2, "t2", 2)]


def test_candidates_are_compared_with_previous_and_ranked(tracking):
    comparison_df = runs.compare_candidates(*tracking)
    assert collect_sorted_tuples(
        comparison_df, "run_id", "previous_run_id", "got_worse", "accuracy_rank"
    ) == [
        ("old", None, None, 1),
        ("tie_a", "tie_b", True, 3),
        ("tie_b", "old", False, 1),
    ]


def test_as_of_join_selects_latest_candidate_finished_by_request_time(spark, tracking):
    requests_by_id = {
        0: ("A", 0),
        1: ("A", 1),
        2: ("A", 5),
        3: ("A", 20),
        4: (None, 20),
    }
    request_rows = [
        (n, symbol, NOON + hour * HOUR, None)
        for n, (symbol, hour) in requests_by_id.items()
    ]
    joined_df = runs.join_candidates_as_of_request(
        create_df(spark, "score_requests", request_rows), *tracking
    )
    assert [
        run_id for _, run_id in collect_sorted_tuples(joined_df, "request_id", "run_id")
    ] == [None, "old", "old", "tie_a", None]
