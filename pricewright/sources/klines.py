"""Parsing and validation of the exchange's raw candlestick ("kline") pages.

Each page's payload is a JSON array of klines. Each kline is an array of twelve positional fields.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from pricewright.functions.dates import from_epoch_millis
from pricewright.functions.evaluation import with_columns_no_pushdown
from pricewright.functions.json_text import parse_strict_json
from pricewright.functions.numbers import parse_integer, parse_number
from pricewright.operators.keyed import get_latest_per_key
from pricewright.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES

HISTORY_START = datetime(2020, 1, 1, tzinfo=UTC)

# Ordering columns for the fetched versions of a bar. Higher values indicate a newer version.
FETCH_ORDER = ("fetched_at", "page_id")


def _parse_time(text: Column) -> Column:
    return from_epoch_millis(parse_integer(text))


# Kline fields mapped to their parsers, in the order that the exchange sends them.
KLINE_FIELDS = {
    "open_time": _parse_time,
    "open": parse_number,
    "high": parse_number,
    "low": parse_number,
    "close": parse_number,
    "volume": parse_number,
    "close_time": _parse_time,
    "quote_asset_volume": parse_number,
    "number_of_trades": parse_integer,
    "taker_buy_base_asset_volume": parse_number,
    "taker_buy_quote_asset_volume": parse_number,
    "unused_field": lambda text: text,
}
REQUIRED_FIELDS = ("open_time", *BAR_VALUES)


def decode(pages_df: DataFrame) -> DataFrame:
    """Return every valid kline with all its fields and ``kline_idx``, its index within the page.

    A kline is valid if it has twelve fields and the first six parse successfully. Any other field
    that fails to parse becomes null.
    """
    klines_df = _explode_klines(pages_df, KLINE_FIELDS).filter("valid")
    return klines_df.select("page_id", "kline_idx", "symbol", *KLINE_FIELDS)


def audit_pages(pages_df: DataFrame) -> DataFrame:
    """Return each page's ``status`` (malformed, empty, bad_klines or ok), counts and time range."""
    grouped = _explode_klines(pages_df, REQUIRED_FIELDS).groupBy(
        "page_id", "symbol", "malformed"
    )
    return grouped.agg(
        expr("int(count_if(valid)) AS valid_klines"),
        expr("int(count(kline_idx) - count_if(valid)) AS invalid_klines"),
        expr("min(open_time) FILTER (WHERE valid) AS first_open_time"),
        expr("max(open_time) FILTER (WHERE valid) AS last_open_time"),
    ).selectExpr(
        "page_id",
        "symbol",
        """CASE WHEN malformed THEN 'malformed'
                WHEN invalid_klines > 0 THEN 'bad_klines'
                WHEN valid_klines = 0 THEN 'empty'
                ELSE 'ok' END AS status""",
        "valid_klines",
        "invalid_klines",
        "first_open_time",
        "last_open_time",
    )


def extract_latest_bars(
    pages_df: DataFrame,
    start: datetime = HISTORY_START,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest valid version of each bar from ``start`` on, with `FETCH_ORDER` columns."""
    if symbols is not None:
        pages_df = pages_df.filter(col("symbol").isin(list(symbols)))
    versions_df = (
        _explode_klines(pages_df, REQUIRED_FIELDS)
        .filter(col("valid") & (col("open_time") >= start))
        .select(*BAR_COLUMNS, *FETCH_ORDER, "kline_idx")
    )
    return get_latest_per_key(versions_df, BAR_KEY, [*FETCH_ORDER, "kline_idx"]).drop(
        "kline_idx"
    )


def _explode_klines(pages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per kline. Pages without klines yield one row with a null ``kline_idx``."""
    payload = parse_strict_json(col("payload"), "array<array<string>>", '[["%d"]]')
    klines_df = (
        pages_df.withColumn("klines", payload)
        .selectExpr(
            "*", "exists(klines, kline -> kline IS NULL) IS NOT FALSE AS malformed"
        )
        .selectExpr(
            "*", "posexplode_outer(if(malformed, NULL, klines)) AS (kline_idx, kline)"
        )
    )
    parsed_cols = {
        name: parse(expr(f"get(kline, {index})"))
        for index, (name, parse) in enumerate(KLINE_FIELDS.items())
        if name in fields
    }
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)
    is_valid_sql = f"{not_null_sql} AND size(kline) = {len(KLINE_FIELDS)} AS valid"
    return with_columns_no_pushdown(klines_df, parsed_cols).selectExpr(
        "*", is_valid_sql
    )
