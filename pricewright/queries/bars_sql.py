"""DuckDB reference SQL for bar query parity tests. Each series is processed as a whole."""


def indicators_sql(
    source_query: str, partition_by: str, order_by: str, value_col: str
) -> str:
    """Build SQL that adds row number ``n``, the indicators and ``target`` to ``source_query``."""
    return f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER w AS n,
           greatest({value_col}::DOUBLE - lag({value_col}::DOUBLE) OVER w, 0) AS gain,
           greatest(lag({value_col}::DOUBLE) OVER w - {value_col}::DOUBLE, 0) AS loss
    FROM ({source_query}) WINDOW w AS (PARTITION BY {partition_by} ORDER BY {order_by})
), smoothed AS (
    SELECT {partition_by}, max(n) AS n, avg(gain) AS g, avg(loss) AS l
    FROM numbered WHERE n BETWEEN 2 AND 15 GROUP BY ALL HAVING count(*) = 14
    UNION ALL
    SELECT {partition_by}, n, (13 * g + gain) / 14, (13 * l + loss) / 14
    FROM (SELECT * REPLACE (n + 1 AS n) FROM smoothed) JOIN numbered USING ({partition_by}, n)
)
SELECT numbered.*,
       CASE WHEN n >= 10 THEN avg({value_col}::DOUBLE) OVER (w ROWS 9 PRECEDING) END AS sma_10,
       CASE WHEN n >= 30 THEN avg({value_col}::DOUBLE) OVER (w ROWS 29 PRECEDING) END AS sma_30,
       CASE WHEN g + l < 1e-8 THEN 0 ELSE 100 * g / (g + l) END AS rsi,
       CASE WHEN lead({value_col}) OVER w > {value_col} THEN 1 ELSE 0 END AS target
FROM numbered LEFT JOIN smoothed USING ({partition_by}, n)
WINDOW w AS (PARTITION BY {partition_by} ORDER BY {order_by})"""


def _current_bars_sql(source_table: str = "bars") -> str:
    return f"""
SELECT * FROM {source_table}
QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY received_at DESC) = 1"""


def _bar_indicators_sql(source_table: str = "bars") -> str:
    source_query = (
        f"SELECT * FROM ({_current_bars_sql(source_table)}) WHERE isfinite(close)"
    )
    return indicators_sql(source_query, "symbol", "open_time", "close")


_IS_COMPLETE = " AND ".join(
    f"isfinite({name})" for name in ("open", "high", "low", "close", "volume")
)
_FEATURE_ROW_COLUMNS = (
    "symbol, open_time, open, high, low, close, volume, sma_10, sma_30, rsi"
)
_ON_TIME_BARS = (
    "(SELECT * FROM bars WHERE received_at <= open_time + INTERVAL 24 HOURS)"
)

MOVING_AVERAGES = (
    f"SELECT symbol, open_time, close, sma_10, sma_30 FROM ({_bar_indicators_sql()})"
)

WILDER_RSI = f"SELECT symbol, open_time, rsi FROM ({_bar_indicators_sql()})"

NEXT_BAR_LABELS = f"""
SELECT symbol, open_time, close,
       lead(open_time) OVER w AS next_open_time, lead(close) OVER w AS next_close,
       CASE WHEN lead(close) OVER w > close THEN 1 ELSE 0 END AS target
FROM ({_current_bars_sql()}) WHERE isfinite(close)
WINDOW w AS (PARTITION BY symbol ORDER BY open_time)"""

INDICATOR_FEATURES = f"""
SELECT {_FEATURE_ROW_COLUMNS}, target FROM ({_bar_indicators_sql()}) WHERE n >= 30 AND {_IS_COMPLETE}"""

FEATURES_OF_BARS_IN_TIME = f"""
SELECT {_FEATURE_ROW_COLUMNS} FROM ({_bar_indicators_sql(_ON_TIME_BARS)}) WHERE n >= 30 AND {_IS_COMPLETE}"""

LATEST_FEATURES = f"""
SELECT symbol, bar_count, open_time, open, high, low, close, volume, sma_10, sma_30, rsi
FROM (SELECT *, count(*) OVER (PARTITION BY symbol) AS bar_count FROM ({_bar_indicators_sql()}))
WHERE bar_count >= 31 AND n >= 30 AND {_IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) = 1"""

SPLIT_FEATURES = f"""
SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC)
                    <= (count(*) OVER (PARTITION BY symbol) + 4) // 5
               THEN 'test' ELSE 'train' END AS split
FROM ({INDICATOR_FEATURES})"""

CHRONOLOGICAL_SPLIT = f"SELECT symbol, open_time, split FROM ({SPLIT_FEATURES})"

BASELINE_ACCURACY = f"""
WITH held_out AS (SELECT * FROM ({SPLIT_FEATURES}) WHERE split = 'test')
SELECT symbol, rule, count(*) AS test_rows,
       count(*) FILTER (up AND target = 1) AS true_up,
       count(*) FILTER (up AND target = 0) AS false_up,
       count(*) FILTER (NOT up AND target = 0) AS true_down,
       count(*) FILTER (NOT up AND target = 1) AS false_down,
       avg((up::INT = target)::INT) AS accuracy
FROM (SELECT symbol, target, 'always_up' AS rule, true AS up FROM held_out
      UNION ALL SELECT symbol, target, 'last_move', close > open FROM held_out
      UNION ALL SELECT symbol, target, 'rsi_reversal', round(rsi, 6) < 50 FROM held_out)
GROUP BY ALL"""

_DAILY_CANDLES = f"""
SELECT symbol, make_timestamp(epoch_us(open_time))::DATE AS bar_date, count(*) AS bar_count,
       arg_min(open, open_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, open_time) AS close, sum(volume) AS volume
FROM ({_current_bars_sql()}) WHERE {_IS_COMPLETE} GROUP BY ALL"""

DAILY_BAR_INDICATORS = f"""
SELECT * EXCLUDE (n, gain, loss, target)
FROM ({indicators_sql(_DAILY_CANDLES, "symbol", "bar_date", "close")})"""

RSI_WARMUP_ERROR = f"""
WITH whole AS MATERIALIZED (SELECT * FROM ({_bar_indicators_sql()})),
histories(history_bars) AS (VALUES (31), (60), (120)),
weights AS (
    SELECT history_bars, age, pow(13 / 14, least(age, history_bars - 15)) / 14 AS weight
    FROM (SELECT history_bars, unnest(range(history_bars - 1)) AS age FROM histories)
), afresh AS (
    SELECT history_bars, symbol, n + age AS n, sum(gain * weight) AS g, sum(loss * weight) AS l
    FROM whole JOIN weights ON n + age >= history_bars GROUP BY ALL
), errors AS (
    SELECT history_bars, abs(rsi - if(g + l < 1e-8, 0, 100 * g / (g + l))) AS error
    FROM afresh JOIN whole USING (symbol, n)
)
SELECT history_bars, count(error) AS compared_bars, avg(error) AS mean_error,
       max(error) AS max_error, count(*) FILTER (error > 1) AS bars_off
FROM histories LEFT JOIN errors USING (history_bars) GROUP BY ALL"""

BAR_SERIES_QUALITY = f"""
WITH versions AS (
    SELECT symbol, open_time, count(*) AS copies, count(DISTINCT received_at) AS downloads,
           min(received_at) AS first_received_at
    FROM bars GROUP BY ALL
), judged AS (
    SELECT *, coalesce({_IS_COMPLETE}, false) AS complete,
           lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS previous_time
    FROM ({_current_bars_sql()}) JOIN versions USING (symbol, open_time)
)
SELECT symbol, sum(copies)::BIGINT AS raw_rows, sum(copies - downloads)::BIGINT AS repeated_rows,
       count(*) AS bar_count,
       count(*) FILTER (downloads > 1) AS revised_bars,
       count(*) FILTER (first_received_at > open_time + INTERVAL 24 HOURS) AS late_bars,
       count(*) FILTER (NOT complete) AS incomplete_bars,
       count(*) FILTER (complete AND (high < low OR volume < 0)) AS impossible_bars,
       count(*) FILTER (open_time > previous_time + INTERVAL 1 HOUR) AS gaps,
       min(open_time) AS first_open_time, max(open_time) AS last_open_time
FROM judged GROUP BY symbol"""
