"""Compare query results with equivalent reference SQL."""

import pytest

from pricewright.queries import (
    bars,
    bars_sql,
    bulletins,
    bulletins_sql,
    reports,
    reports_sql,
    runs,
    runs_sql,
    samples,
    samples_sql,
    streams,
    trend,
)
from tests.support.snapshot import assert_same_rows

SQL_BY_QUERY = {
    bars.bar_series_quality: bars_sql.BAR_SERIES_QUALITY,
    bars.moving_averages: bars_sql.MOVING_AVERAGES,
    bars.wilder_rsi: bars_sql.WILDER_RSI,
    bars.next_bar_labels: bars_sql.NEXT_BAR_LABELS,
    bars.indicator_features: bars_sql.INDICATOR_FEATURES,
    bars.latest_features: bars_sql.LATEST_FEATURES,
    bars.chronological_split: bars_sql.CHRONOLOGICAL_SPLIT,
    bars.daily_bar_indicators: bars_sql.DAILY_BAR_INDICATORS,
    bars.rsi_warmup_error: bars_sql.RSI_WARMUP_ERROR,
    bars.update_features_incremental: bars_sql.INDICATOR_FEATURES,
    trend.trend_baseline_accuracy: bars_sql.BASELINE_ACCURACY,
    streams.stream_trend_features: bars_sql.FEATURES_OF_BARS_IN_TIME,
    bulletins.discover_new_files: bulletins_sql.NEW_FILES,
    reports.commodity_price_indicators: reports_sql.COMMODITY_PRICE_INDICATORS,
    reports.latest_wholesale_prices: reports_sql.LATEST_WHOLESALE_PRICES,
    reports.check_reported_variation: reports_sql.REPORTED_VARIATION_CHECK,
    reports.reconcile_price_sources: reports_sql.PRICE_SOURCE_RECONCILIATION,
    reports.reconcile_ledger: reports_sql.LEDGER_RECONCILIATION,
    samples.quality_gate_report: samples_sql.QUALITY_GATE_REPORT,
    samples.gate_deliveries: samples_sql.DELIVERY_VERDICTS,
    runs.record_runs: runs_sql.RUN_RECORDS,
    runs.latest_candidate_run: runs_sql.LATEST_CANDIDATES,
    runs.best_trial_per_study: runs_sql.BEST_TRIALS,
    runs.compare_candidates: runs_sql.CANDIDATE_COMPARISON,
    runs.candidate_at_request_time: runs_sql.CANDIDATES_AT_REQUEST_TIME,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(snapshot, query):
    assert_same_rows(snapshot.run(query), snapshot.sql(SQL_BY_QUERY[query]))
