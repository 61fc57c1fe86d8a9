"""Tests for prediction request validation, features and monitoring."""

import json
from collections import Counter

import pytest

from pricewright.queries import bars_sql, requests, streams
from pricewright.sources.requests import parse_requests
from tests.support import plain_market as plain
from tests.support.odd_rows import NOON, make_request_bars
from tests.support.snapshot import assert_same_rows, create_df, select_columns


@pytest.fixture(scope="module")
def read(snapshot):
    return plain.read_requests(snapshot.table("score_requests"))


@pytest.fixture(scope="module")
def valid(read):
    return [request for request in read if request["status"] == "ok"]


def test_validate_score_requests(snapshot, read):
    expected = select_columns(
        read, "request_id", "status", "bar_count", "first_bad_idx"
    )
    assert_same_rows(snapshot.run(requests.validate_score_requests), expected)


def test_non_object_element_does_not_affect_validation_of_other_elements(spark):
    first, *rest = map(json.dumps, make_request_bars(31))
    float_time_bar = json.dumps(
        make_request_bars(1)[0] | {"open_time": 1700000000000.0}
    )
    duplicate_key_bar = first[:-1] + ', "note": "a \\"b\\" \\\\", "note": 2}'
    cases = {
        (float_time_bar, *rest, "7"): ("bad_field", 32, 0),
        (duplicate_key_bar, *rest, "7"): ("bad_field", 32, 31),
        (duplicate_key_bar, *rest): ("ok", 31, None),
        (*rest, json.dumps(first)): ("bad_field", 31, 30),
        (*rest, f"[{first}]"): ("bad_field", 31, 30),
    }
    request_rows = [
        (n, "A", NOON, '{"data": [%s]}' % ", ".join(data))
        for n, data in enumerate(cases)
    ]
    parsed_df = parse_requests(create_df(spark, "score_requests", request_rows)).sort(
        "request_id"
    )
    results = parsed_df.select("status", "bar_count", "first_bad_idx").collect()
    assert list(map(tuple, results)) == list(cases.values())


def test_request_features(snapshot, valid):
    columns = (
        "request_id",
        "bar_count",
        "open_time",
        *plain.OHLCV_COLUMNS,
        "sma_10",
        "sma_30",
        "rsi",
    )
    assert_same_rows(
        snapshot.run(requests.request_features), select_columns(valid, *columns)
    )


def test_training_serving_skew(snapshot, valid):
    history = {
        (r["symbol"], r["open_time"]): r
        for r in snapshot.sql(bars_sql.INDICATOR_FEATURES)
    }
    expected = select_columns(valid, "request_id", "symbol", "bar_count", "open_time")
    for row, request in zip(expected, valid):
        history_row = history.get((row["symbol"], row["open_time"]), {})
        for name in ("sma_30", "rsi"):
            row |= {
                f"request_{name}": request[name],
                f"history_{name}": history_row.get(name),
            }
        row["skewed"] = (
            abs(request["rsi"] - history_row["rsi"]) > 1 if history_row else None
        )
    assert_same_rows(snapshot.run(requests.serving_feature_skew), expected)


def test_daily_health_counts(snapshot, read):
    daily_counts = {}
    for request in read:
        daily_counts.setdefault(request["received_at"].date(), Counter())[
            request["status"]
        ] += 1
    expected = [
        {"request_date": day, "requests": counts.total()}
        | {
            status: counts[status]
            for status in ("ok", "malformed", "too_short", "bad_field")
        }
        for day, counts in daily_counts.items()
    ]
    assert_same_rows(snapshot.run(streams.stream_request_health), expected)
