"""Tests for parsing exchange kline pages and building bar tables from them."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from pricewright.plans import bar_refresh
from pricewright.queries import bars, streams
from pricewright.schemas import BAR_COLUMNS, BAR_VALUES
from pricewright.sources.exchange import (
    read_bars_csv,
    read_symbol_csvs,
    read_symbol_folders,
    write_symbol_csvs,
)
from tests.support import plain_market as plain
from tests.support.odd_rows import HOUR, MILLIS_2020, NOON, make_bar_rows, make_kline
from tests.support.snapshot import assert_same_rows, create_df, collect_rows


def test_decode_klines(snapshot):
    pages = snapshot.table("kline_pages")
    expected = [
        kline for page in pages for kline in plain.parse_klines(page) or [] if kline
    ]
    assert_same_rows(snapshot.run(bars.decode_klines), expected)


def test_audit_kline_pages(snapshot):
    expected = []
    for page in snapshot.table("kline_pages"):
        klines = plain.parse_klines(page)
        open_times = [kline["open_time"] for kline in klines or [] if kline]
        if klines:
            status = "bad_klines" if None in klines else "ok"
        else:
            status = "malformed" if klines is None else "empty"
        expected.append(
            {
                "page_id": page["page_id"],
                "symbol": page["symbol"],
                "status": status,
                "valid_klines": len(open_times),
                "invalid_klines": len(klines or []) - len(open_times),
                "first_open_time": min(open_times, default=None),
                "last_open_time": max(open_times, default=None),
            }
        )
    assert_same_rows(snapshot.run(bars.audit_kline_pages), expected)


@pytest.mark.parametrize("query", [bars.ingest_bars, streams.stream_kline_bars])
def test_ingest_keeps_latest_version_of_each_bar(snapshot, query):
    assert_same_rows(
        snapshot.run(query), plain.extract_bars(snapshot.table("kline_pages"))
    )


def test_incremental_refresh(snapshot):
    merged = {}
    for bar in sorted(snapshot.table("bars"), key=lambda bar: bar["received_at"]):
        nan_to_null = {
            name: None for name in plain.OHLCV_COLUMNS if math.isnan(bar[name] or 0)
        }
        existing_bar = (
            {name: bar[name] for name in BAR_COLUMNS} | nan_to_null | {"origin": "kept"}
        )
        merged[bar["symbol"], bar["open_time"]] = existing_bar
    for bar in plain.extract_bars(snapshot.table("kline_pages")):
        key = bar["symbol"], bar["open_time"]
        merged[key] = bar | {"origin": "replaced" if key in merged else "added"}
    assert_same_rows(snapshot.run(bars.refresh_bars_incremental), list(merged.values()))


def test_merge_ignores_stale_and_duplicate_pages(spark, store):
    newer_df = create_df(
        spark, "kline_pages", [(1, "A", NOON, json.dumps([make_kline(close=2)]))]
    )
    older_df = create_df(
        spark, "kline_pages", [(2, "A", NOON - HOUR, json.dumps([make_kline(close=1)]))]
    )
    for pages_df in (newer_df, older_df.union(newer_df), older_df, older_df.limit(0)):
        bar_refresh.merge_pages(store, pages_df)
    [bar] = collect_rows(bar_refresh.read_bar_history(store))
    assert (bar["close"], bar["origin"]) == (2, "added")


def test_full_refresh_overwrites_output_and_filters_by_symbol_and_start_time(
    spark, tmp_path
):
    payload = json.dumps([make_kline(), make_kline(MILLIS_2020 + 86_400_000)])
    pages_df = create_df(
        spark, "kline_pages", [(1, "A", NOON, payload), (2, "B", NOON, payload)]
    )
    output_dir = str(tmp_path / "bars")
    second_day = datetime(2020, 1, 2, tzinfo=UTC)

    assert bar_refresh.refresh_bars(pages_df, output_dir) == 4
    assert bar_refresh.refresh_bars(pages_df, output_dir, second_day, ["B"]) == 1

    [bar] = collect_rows(read_bars_csv(spark, output_dir))
    assert (bar["symbol"], bar["open_time"]) == ("B", second_day)
    [part_file] = (tmp_path / "bars").glob("part-*")
    assert (
        part_file.read_text().splitlines()[0]
        == "symbol,open_time,open,high,low,close,volume"
    )


def test_full_refresh_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        bar_refresh.refresh_bars(create_df(spark, "kline_pages", []), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_bars_round_trip_through_symbol_csvs(snapshot):
    versions = sorted(snapshot.table("bars"), key=lambda bar: bar.pop("received_at"))
    expected = list(
        {(bar["symbol"], bar["open_time"]): bar for bar in versions}.values()
    )
    for bar in expected:
        bar.update(
            {name: None for name in BAR_VALUES if not math.isfinite(bar[name] or 0)}
        )
    assert_same_rows(snapshot.run(bars.exchange_symbol_bar_files), expected)


def test_symbol_csv_is_overwritten_with_time_sorted_ohlcv_rows(spark, tmp_path):
    initial_bars = make_bar_rows("A/b", [7.0] * 5) + make_bar_rows("", [1.0])
    manifest_df = write_symbol_csvs(
        create_df(spark, "bars", initial_bars), str(tmp_path)
    )
    paths = {
        symbol: str(tmp_path / subfolder) for symbol, subfolder in manifest_df.collect()
    }
    new_bars = make_bar_rows(
        "A/b", [0.1 + 0.2, math.inf], step=timedelta(milliseconds=500)
    )

    write_symbol_csvs(create_df(spark, "bars", new_bars[::-1]), str(tmp_path))

    [part_file] = Path(paths["A/b"]).glob("part-*")
    assert part_file.read_text().splitlines() == [
        "open_time,open,high,low,close,volume",
        "2025-07-04 12:00:00,1.0,2.0,0.5,0.30000000000000004,9.0",
        "2025-07-04 12:00:00.5,1.0,2.0,0.5,,9.0",
    ]
    symbols = [bar["symbol"] for bar in collect_rows(read_symbol_csvs(spark, paths))]
    assert sorted(symbols) == ["", "A/b", "A/b"]
    filtered_df = read_symbol_folders(
        str(tmp_path), manifest_df.filter("symbol = 'A/b'")
    )
    assert [bar["symbol"] for bar in collect_rows(filtered_df)] == ["A/b", "A/b"]


def test_empty_input_produces_no_symbol_folders(spark, tmp_path):
    output_dir = str(tmp_path / "bars [1h]")
    manifest_df = write_symbol_csvs(create_df(spark, "bars", []), output_dir)
    assert read_symbol_folders(output_dir, manifest_df).isEmpty()


def test_reads_symbol_csv_with_special_characters_in_file_name(spark, tmp_path):
    csv_path = tmp_path / "my [1h] bars+100% ñ.csv"
    csv_path.write_text(
        "open_time,open,high,low,close,volume\n2025-07-04 12:00:00,1,2,0.5,,9\n"
    )
    [bar] = collect_rows(read_symbol_csvs(spark, {"X": str(csv_path)}))
    assert list(bar.values()) == ["X", NOON, 1, 2, 0.5, None, 9]
