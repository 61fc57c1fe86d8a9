"""Tests for incremental feature table updates and streaming features."""

from dataclasses import replace
from datetime import timedelta
from urllib.parse import unquote

import pytest
from pyspark.errors import StreamingQueryException

from pricewright.models.registry import NoCandidateError, Registry
from pricewright.models.trend import TreeParams, predict
from pricewright.operators.bars import get_latest_bars
from pricewright.operators.features import FEATURE_ROW_COLUMNS, build_feature_rows
from pricewright.plans import feature_table
from pricewright.plans.trend_training import TREND_EXPERIMENT, train_candidate
from pricewright.sources.store import Partitioning, Store
from pricewright.streaming.features import FeatureStream
from pricewright.streaming.feeds import Feed
from pricewright.streaming.requests import (
    REQUEST_HEALTH,
    monitor_requests,
    serve_requests,
)
from tests.support.odd_rows import HOUR, NOON, make_bar_rows
from tests.support.snapshot import assert_same_rows, create_df, collect_rows

CLOSES = [float(10 + index * 7 % 11) for index in range(90)]


def revise_bar(bar: tuple, close: float | None, delay: timedelta) -> tuple:
    return (*bar[:5], close, bar[6], bar[1] + delay)


def compute_batch_features(spark, versions: list[tuple]):
    return build_feature_rows(get_latest_bars(create_df(spark, "bars", versions)))


def test_out_of_order_updates_match_batch_features(spark, store):
    active = make_bar_rows("BUSY", CLOSES)
    idle = make_bar_rows("IDLE", CLOSES[:40], NOON - timedelta(days=99))
    updates = [
        *active[70:],
        active[50],
        revise_bar(active[45], None, 99 * HOUR),
        revise_bar(active[60], 3.0, 99 * HOUR),
    ]

    feature_table.update_features(
        store, create_df(spark, "bars", [*active[:50], *active[51:70], *idle])
    )
    files_before = set(store.read(feature_table.BAR_INDICATORS).inputFiles())
    feature_table.update_features(store, create_df(spark, "bars", updates))
    feature_table.update_features(
        store, create_df(spark, "bars", [*updates[:5], active[45], active[60]])
    )

    expected_df = compute_batch_features(spark, [*active, *idle, *updates])
    assert_same_rows(
        collect_rows(feature_table.read_features(store)), collect_rows(expected_df)
    )
    [unchanged_file] = files_before & set(
        store.read(feature_table.BAR_INDICATORS).inputFiles()
    )
    assert "month_bucket=202503" in unchanged_file


def test_late_correction_does_not_rewrite_other_buckets(spark, store):
    bars_a, bars_b = (
        make_bar_rows(symbol, CLOSES, step=timedelta(days=3)) for symbol in ("A", "B")
    )
    correction = revise_bar(bars_a[50], 3.0, 9999 * HOUR)
    feature_table.update_features(store, create_df(spark, "bars", [*bars_a, *bars_b]))
    files_before = set(store.read(feature_table.BAR_INDICATORS).inputFiles())

    feature_table.update_features(store, create_df(spark, "bars", [correction]))

    new_files = (
        set(store.read(feature_table.BAR_INDICATORS).inputFiles()) - files_before
    )
    # The preceding bar is relabeled, so the rewrite starts from that bar's month.
    rewrite_start = bars_a[49][1].replace(day=1, hour=0)
    rewritten_symbols = [
        row.symbol for row in spark.read.parquet(*map(unquote, new_files)).collect()
    ]
    assert rewritten_symbols == ["A" for bar in bars_a if bar[1] >= rewrite_start]
    expected_df = compute_batch_features(spark, [*bars_a, *bars_b, correction])
    assert_same_rows(
        collect_rows(feature_table.read_features(store)), collect_rows(expected_df)
    )


def test_partitioning_mismatch_raises_instead_of_returning_no_rows(spark, store):
    feature_table.update_features(
        store, create_df(spark, "bars", make_bar_rows("A", CLOSES))
    )
    by_month = Partitioning.by_month_of_time("open_time")
    with pytest.raises(ValueError, match="not partitioned by month"):
        Store(spark, store.root).read(
            replace(feature_table.BAR_INDICATORS, partitioning=by_month)
        )


def test_stream_handles_revisions_idle_symbols_and_batch_replay(
    spark, store, tmp_path, monkeypatch
):
    stream = FeatureStream(store, lateness=3 * HOUR)
    source = Feed(str(tmp_path / "feed"))
    active = make_bar_rows("BUSY", CLOSES)
    idle = make_bar_rows("IDLE", CLOSES[:20]) + make_bar_rows(
        "IDLE", CLOSES[:15], NOON + 70 * HOUR
    )
    on_time = [
        *active,
        *idle,
        revise_bar(active[38], 1.0, 3 * HOUR),
        revise_bar(active[59], None, 2 * HOUR),
    ]
    versions = [*on_time, revise_bar(active[39], 99.0, 4 * HOUR)]
    apply_batch = FeatureStream.apply_batch

    def deliver_bars(start_hour: int, end_hour: int) -> None:
        batch = [
            bar
            for bar in versions
            if NOON + start_hour * HOUR < bar[-1] <= NOON + end_hour * HOUR
        ]
        source.deliver(create_df(spark, "bars", batch))

    def apply_batch_then_fail(*args) -> None:
        apply_batch(*args)
        raise InterruptedError

    assert stream.read().isEmpty()
    deliver_bars(0, 40)
    stream.start(source).awaitTermination()
    assert stream.read().count() == 11
    deliver_bars(40, 60)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FeatureStream, "apply_batch", apply_batch_then_fail)
        stream.start(source).awaitTermination()
    deliver_bars(60, 99)
    stream.start(source).awaitTermination()

    expected_df = compute_batch_features(spark, on_time).select(*FEATURE_ROW_COLUMNS)
    assert_same_rows(
        collect_rows(stream.read().select(*FEATURE_ROW_COLUMNS)),
        collect_rows(expected_df),
    )


def test_out_of_order_micro_batches_drop_no_rows(spark, store, tmp_path):
    active = make_bar_rows("BUSY", CLOSES, step=3 * HOUR)
    idle = make_bar_rows("IDLE", CLOSES[:25]) + make_bar_rows(
        "IDLE", CLOSES[:15], NOON + 240 * HOUR
    )
    revision = revise_bar(active[40], 1.0, 20 * HOUR)
    expected_df = compute_batch_features(spark, [*active, *idle, revision])
    model = train_candidate(Registry(store), expected_df, TreeParams(3, 3))
    stream = FeatureStream(store, experiment=TREND_EXPERIMENT)
    source = Feed(str(tmp_path / "feed"), max_batch_bytes=1)
    for batch in (
        [*active[60:], revision],
        active[:30] + idle[:25],
        active[30:60],
        idle[25:],
    ):
        source.deliver(create_df(spark, "bars", batch).coalesce(1))

    query = stream.start(source)
    query.awaitTermination()

    assert query.lastProgress.batchId == 3
    actual_df = stream.read()
    assert_same_rows(
        collect_rows(actual_df),
        collect_rows(predict(model, expected_df).select(*actual_df.columns)),
    )


def test_late_duplicate_request_is_counted_once(spark, store, tmp_path):
    source = Feed(str(tmp_path / "feed"))
    first = (1, "A", NOON, None)
    second = (2, "A", NOON + timedelta(days=400), '{"data": []}')
    for requests in ([first, second], [first, (3, "A", NOON + HOUR, None)]):
        source.deliver(create_df(spark, "score_requests", requests))
        monitor_requests(store, source).awaitTermination()
    counts_df = (
        store.read(REQUEST_HEALTH).sort("request_date").select("requests", "malformed")
    )
    assert list(map(tuple, counts_df.collect())) == [(2, 2), (1, 0)]


def test_scoring_streams_fail_to_start_without_candidate_model(store, tmp_path):
    source = Feed(str(tmp_path / "feed"))
    with pytest.raises(NoCandidateError):
        FeatureStream(store, experiment="untrained").start(source)
    with pytest.raises(NoCandidateError):
        serve_requests(store, source)
