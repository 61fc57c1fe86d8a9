"""Tests that compare approximate quantiles and distinct counts with exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from pricewright.operators.features import FEATURES
from pricewright.operators.sketches import QUANTILES
from pricewright.queries import bars_sql, reports, requests
from tests.support.plain_market import read_requests


def assert_summary_matches(
    values: list, row: dict, count_col: str, min_col: str, max_col: str
) -> None:
    values, size = sorted(values), len(values)
    assert (row[count_col], row[min_col], row[max_col]) == pytest.approx(
        (size, values[0], values[-1])
    )
    for name, quantile in QUANTILES.items():
        tolerance = abs(row[name]) / 10**9
        min_rank = bisect_left(values, row[name] - tolerance) + 1
        max_rank = bisect_right(values, row[name] + tolerance)
        assert min_rank <= max_rank
        assert (
            min_rank - 0.01 * size - 1 <= quantile * size <= max_rank + 0.01 * size + 1
        )


def test_monthly_price_quantiles(snapshot):
    groups = defaultdict(list)
    for row in snapshot.table("wholesale_prices"):
        groups[row["product_name"], row["report_date"].replace(day=1)].append(
            row["price"]
        )
    for row in snapshot.run(reports.approx_price_quantiles):
        prices = groups.pop((row["product_name"], row["month_start"]))
        assert_summary_matches(prices, row, "quotes", "min_price", "max_price")
    assert not groups


def test_feature_drift(snapshot):
    valid_requests = [
        row
        for row in read_requests(snapshot.table("score_requests"))
        if row["status"] == "ok"
    ]
    groups = defaultdict(list)
    for row in [*snapshot.sql(bars_sql.SPLIT_FEATURES), *valid_requests]:
        for feature in FEATURES:
            groups[row.get("split", "requests"), feature].append(row[feature])
    for row in snapshot.run(requests.approx_feature_drift):
        values = groups.pop((row["population"], row["feature"]))
        assert_summary_matches(values, row, "row_count", "min_value", "max_value")
    assert not groups


def test_monthly_coverage(snapshot):
    groups = defaultdict(list)
    for feed, table in (("service", "city_prices"), ("bulletin", "wholesale_prices")):
        for row in snapshot.table(table):
            if day := row.get("capture_date") or row.get("report_date"):
                groups[feed, day.replace(day=1)].append(
                    (row["product_name"], row["city_name"])
                )
    for row in snapshot.run(reports.approx_price_coverage):
        pairs = groups.pop((row["feed"], row["month_start"]))
        product_count, city_count = (len(set(names) - {None}) for names in zip(*pairs))
        series_count = len({pair for pair in pairs if None not in pair})
        assert row["row_count"] == len(pairs)
        estimates = (row["products"], row["cities"], row["series"])
        assert estimates == pytest.approx(
            (product_count, city_count, series_count), rel=0.05, abs=2
        )
    assert not groups
