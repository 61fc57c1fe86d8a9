"""Feature engineering for the trend model, from stored bars and from prediction requests.

Functions that take ``bars_df`` expect deduplicated bars, as returned by `get_latest_bars`. A
symbol's series consists of its bars with a finite close, in time order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, when

from pricewright.functions.numbers import all_finite
from pricewright.functions.smoothing import DEFAULT_PERIODS, IndicatorPeriods
from pricewright.operators.bars import BAR_SERIES
from pricewright.operators.indicators import (
    RESUME_COLUMNS,
    compute_array_indicators,
    with_indicators,
)
from pricewright.operators.series import (
    moving_average,
    next_row,
    apply_series_functions,
    position,
)
from pricewright.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES
from pricewright.sources.requests import MIN_BARS, parse_requests

INDICATORS = tuple(DEFAULT_PERIODS.columns)
FEATURES = (*INDICATORS, *BAR_VALUES)
FEATURE_ROW_COLUMNS = (*BAR_COLUMNS, *INDICATORS)


def compute_bar_indicators(
    bars_df: DataFrame, periods: IndicatorPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Return each symbol's series with the columns that `with_indicators` adds."""
    series_df = bars_df.filter(all_finite("close"))
    return with_indicators(series_df, ["symbol"], "open_time", "close", periods)


def compute_moving_averages(
    bars_df: DataFrame, periods: Sequence[int] = DEFAULT_PERIODS.sma
) -> DataFrame:
    """Return each close with ``sma_<period>``, the simple moving average ending at that bar."""
    averages = {
        f"sma_{period}": moving_average(col("close"), period) for period in periods
    }
    return apply_series_functions(
        _partition_closes_by_block(bars_df, "close"), BAR_SERIES, **averages
    )


def compute_rsi(bars_df: DataFrame, period: int = DEFAULT_PERIODS.rsi) -> DataFrame:
    """Return each bar's ``rsi``, computed over the symbol's full history."""
    rsi_df = compute_bar_indicators(
        bars_df.select(*BAR_KEY, "close"), IndicatorPeriods(sma=(), rsi=period)
    )
    return rsi_df.select(*BAR_KEY, "rsi")


def compute_next_bar_labels(bars_df: DataFrame) -> DataFrame:
    """Return each close with the next bar and ``target``: 1 if the next close is higher, else 0."""
    closes_df = _partition_closes_by_block(bars_df, "close")
    return apply_series_functions(
        closes_df, BAR_SERIES, next=next_row("open_time", "close")
    ).selectExpr(
        *closes_df.columns,
        "next.open_time AS next_open_time",
        "next.close AS next_close",
        "if(next.close > close, 1, 0) AS target",
    )


def is_feature_row(periods: IndicatorPeriods = DEFAULT_PERIODS) -> Column:
    """Check that a bar is past the warm-up period and all its OHLCV values are finite."""
    return (col("position") >= periods.warm_up) & all_finite(*BAR_VALUES)


def get_feature_keys(
    bars_df: DataFrame, periods: IndicatorPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the keys that `build_feature_rows` would produce, without computing indicators."""
    flagged_df = _partition_closes_by_block(
        bars_df, all_finite(*BAR_VALUES).alias("is_complete")
    )
    indexed_df = apply_series_functions(flagged_df, BAR_SERIES, position=position())
    return indexed_df.filter(f"position >= {periods.warm_up} AND is_complete").select(
        *BAR_KEY
    )


def build_feature_rows(
    bars_df: DataFrame, periods: IndicatorPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Build the training table: each complete bar after warm-up, with indicators and ``target``.

    A symbol's latest bar has no next bar yet and is labelled 0.
    """
    features_df = compute_bar_indicators(bars_df.select(*BAR_COLUMNS), periods).filter(
        is_feature_row(periods)
    )
    return features_df.select(*BAR_COLUMNS, *periods.columns, "target")


def get_latest_features(bars_df: DataFrame, min_bars: int = MIN_BARS) -> DataFrame:
    """Return the latest feature row for each symbol whose series has at least ``min_bars`` bars."""
    return (
        compute_bar_indicators(bars_df.select(*BAR_COLUMNS))
        .withColumn("feature_time", when(is_feature_row(), col("open_time")))
        .groupBy("symbol")
        .agg(
            expr("count(*) AS bar_count"),
            *(
                expr(f"max_by({name}, feature_time) AS {name}")
                for name in FEATURE_ROW_COLUMNS[1:]
            ),
        )
        .filter(f"bar_count >= {min_bars} AND open_time IS NOT NULL")
    )


def get_last_n_bars(indicators_df: DataFrame, n: int) -> DataFrame:
    """Return the last ``n`` bars of each series with their ``age``, which is 0 for the latest.

    Spark applies the limit within each task before the shuffle, so the shuffle size does not
    depend on the length of the series.
    """
    latest_first_window = Window.partitionBy("symbol").orderBy(desc("open_time"))
    return (
        indicators_df.filter("position IS NOT NULL")
        .withColumn("age", row_number().over(latest_first_window))
        .filter(col("age") <= n)
        .withColumn("age", col("age") - 1)
    )


def compute_incremental_indicators(
    lookback_df: DataFrame, bars_df: DataFrame
) -> DataFrame:
    """Compute indicators for ``bars_df`` without reprocessing the full history.

    ``lookback_df`` holds the immediately preceding bars, with the columns of ``bars_df`` and the
    `RESUME_COLUMNS`: one warm-up period per symbol, or all bars if there are fewer. Rows from both
    inputs are returned, but the moving averages of lookback rows must not be used. Bars without a
    finite close are returned with null indicators, so that they still supersede older versions.
    """
    state_df = lookback_df.select(*bars_df.columns, *RESUME_COLUMNS)
    indicators_df = compute_bar_indicators(
        state_df.unionByName(bars_df, allowMissingColumns=True)
    )
    return indicators_df.unionByName(
        bars_df.filter(~all_finite("close")), allowMissingColumns=True
    )


def build_request_features(requests_df: DataFrame) -> DataFrame:
    """Return deduplicated requests, each with its ``status`` and the features of its last bar.

    Indicators are computed from the request's own bars, in payload order. The features are null
    unless the status is ``ok``.
    """
    # Null out the bars of rejected requests so that all derived columns are null too.
    parsed_df = parse_requests(requests_df).withColumn(
        "bars", expr("if(status = 'ok', bars, NULL)")
    )
    features_df = parsed_df.selectExpr(
        "*", "bars.close AS closes", "try_element_at(bars, -1) AS last_bar"
    ).withColumns(compute_array_indicators(col("closes")))
    request_cols = ("request_id", "symbol", "received_at", "status", "bar_count")
    return features_df.select(*request_cols, "last_bar.*", *INDICATORS).distinct()


def _partition_closes_by_block(bars_df: DataFrame, column: str | Column) -> DataFrame:
    """Select the key and ``column`` from bars with a finite close.

    Repartitions by symbol and block so that per-block aggregation needs no further shuffle.
    """
    closes_df = bars_df.filter(all_finite("close")).select(*BAR_KEY, column)
    return closes_df.repartition("symbol", BAR_SERIES.block_of_row)
