"""Pure-Python reference implementations of kline parsing, request parsing and indicators."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from itertools import pairwise

OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def number(value: object) -> float | None:
    text = value if isinstance(value, str) else json.dumps(value)
    if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return float(text) if math.isfinite(float(text)) else None
    return None


def parse_integer(value: object) -> int | None:
    text = value if isinstance(value, str) else json.dumps(value)
    if re.fullmatch(r" *[+-]?\d+ *", text, re.ASCII) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def parse_epoch_millis(value: object) -> datetime | None:
    millis = parse_integer(value)
    try:
        return EPOCH + timedelta(milliseconds=millis) if millis >= 0 else None
    except (TypeError, OverflowError):
        return None


def parse_strict_json(text: str | None) -> object:
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def compute_indicators(
    values: list[float], rsi_period: int = 14, sma_periods=(10, 30)
) -> list[dict]:
    changes = [current - previous for previous, current in pairwise(values)]
    rows = []
    for index in range(len(values)):
        row = {
            f"sma_{n}": (
                sum(values[index + 1 - n : index + 1]) / n if index >= n - 1 else None
            )
            for n in sma_periods
        }
        if index == rsi_period:
            gain = sum(max(change, 0) for change in changes[:rsi_period]) / rsi_period
            loss = sum(max(-change, 0) for change in changes[:rsi_period]) / rsi_period
        elif index > rsi_period:
            gain = (gain * (rsi_period - 1) + max(changes[index - 1], 0)) / rsi_period
            loss = (loss * (rsi_period - 1) + max(-changes[index - 1], 0)) / rsi_period
        row["rsi"] = None
        if index >= rsi_period:
            row["rsi"] = 0.0 if gain + loss < 1e-8 else 100 * gain / (gain + loss)
        rows.append(row)
    return rows


def parse_klines(page: dict) -> list[dict | None] | None:
    """Parse a page's klines, using None for invalid ones. Return None if the page is malformed."""
    payload = parse_strict_json(page["payload"])
    if not isinstance(payload, list) or not all(
        isinstance(item, list) for item in payload
    ):
        return None
    klines = []
    for index, fields in enumerate(payload):
        if len(fields) != 12 or None in (
            parse_epoch_millis(fields[0]),
            *map(number, fields[1:6]),
        ):
            klines.append(None)
            continue
        unused = fields[11]
        klines.append(
            {"page_id": page["page_id"], "kline_idx": index, "symbol": page["symbol"]}
            | {
                "open_time": parse_epoch_millis(fields[0]),
                **dict(zip(OHLCV_COLUMNS, map(number, fields[1:6]))),
            }
            | {
                "close_time": parse_epoch_millis(fields[6]),
                "quote_asset_volume": number(fields[7]),
                "number_of_trades": parse_integer(fields[8]),
                "taker_buy_base_asset_volume": number(fields[9]),
                "taker_buy_quote_asset_volume": number(fields[10]),
                "unused_field": (
                    unused if isinstance(unused, str | None) else json.dumps(unused)
                ),
            }
        )
    return klines


def extract_bars(pages: list[dict]) -> list[dict]:
    bars = {}
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"])):
        for kline in filter(None, parse_klines(page) or []):
            if kline["open_time"].year >= 2020:
                bar = {
                    name: kline[name]
                    for name in ("symbol", "open_time", *OHLCV_COLUMNS)
                }
                bars[kline["symbol"], kline["open_time"]] = bar
    return list(bars.values())


def parse_request(request: dict) -> dict:
    """Parse a request into a row with its validation status and, if valid, its features."""
    body = parse_strict_json(request["body"])
    row = {name: request[name] for name in ("request_id", "symbol", "received_at")}
    row |= dict.fromkeys(["bar_count", "first_bad_idx", "open_time", *OHLCV_COLUMNS])
    row |= dict.fromkeys(["sma_10", "sma_30", "rsi"])
    if not isinstance(body, dict) or not isinstance(body.get("data"), list):
        return row | {"status": "malformed"}
    raw_bars = [item if isinstance(item, dict) else {} for item in body["data"]]
    bars = [
        {"open_time": parse_epoch_millis(bar.get("open_time"))}
        | {name: number(bar.get(name)) for name in OHLCV_COLUMNS}
        for bar in raw_bars
    ]
    invalid_indices = [index for index, bar in enumerate(bars) if None in bar.values()]
    row |= {
        "bar_count": len(bars),
        "first_bad_idx": invalid_indices[0] if invalid_indices else None,
    }
    if len(bars) < 31 or invalid_indices:
        return row | {"status": "too_short" if len(bars) < 31 else "bad_field"}
    return (
        row
        | {"status": "ok"}
        | bars[-1]
        | compute_indicators([bar["close"] for bar in bars])[-1]
    )


def read_requests(requests: list[dict]) -> list[dict]:
    return [
        parse_request(request)
        for request in {r["request_id"]: r for r in requests}.values()
    ]
