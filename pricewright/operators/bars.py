"""Deduplication, daily rollups and data quality profiling for price bars."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lag, when

from pricewright.functions.dates import gap_exceeds, utc_date
from pricewright.functions.numbers import all_finite
from pricewright.operators.series import BLOCK_COLUMN, Series
from pricewright.schemas import BAR_KEY, BAR_VALUES

# Daily blocks stay small: 24 hourly bars, or 86,400 at one bar per second.
BAR_SERIES = Series.by_time(["symbol"], "open_time", timedelta(days=1))

_INCOMPLETE, _IMPOSSIBLE = 1, 2


def get_latest_bars(versions_df: DataFrame) -> DataFrame:
    """Deduplicate bars, keeping the latest version of each by ``received_at``.

    A download contains one version of each bar, so ties are exact duplicates. Each column can
    therefore be selected independently, which lets Spark use hash aggregation instead of a sort.
    """
    return versions_df.groupBy(*BAR_KEY).agg(
        *(expr(f"max_by({name}, received_at) AS {name}") for name in BAR_VALUES),
        expr("max(received_at) AS received_at"),
    )


def daily_candles(bars_df: DataFrame) -> DataFrame:
    """Roll up deduplicated bars per symbol and UTC ``bar_date``, skipping incomplete bars."""
    return (
        bars_df.filter(all_finite(*BAR_VALUES))
        .groupBy("symbol", utc_date("open_time").alias("bar_date"))
        .agg(
            expr("count(*) AS bar_count"),
            expr("min_by(open, open_time) AS open"),
            expr("max(high) AS high"),
            expr("min(low) AS low"),
            expr("max_by(close, open_time) AS close"),
            expr("sum(volume) AS volume"),
        )
    )


def series_quality(
    versions_df: DataFrame,
    interval: timedelta = timedelta(hours=1),
    allowed_lateness: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Count the data quality issues that would distort each symbol's indicators.

    A bar is late if it first arrived more than ``allowed_lateness`` after it opened. A gap occurs
    where consecutive bars open more than ``interval`` apart.
    """
    issue_code = (
        when(~all_finite(*BAR_VALUES), _INCOMPLETE)
        .when(expr("high < low OR volume < 0"), _IMPOSSIBLE)
        .otherwise(0)
    )
    bars_df = (
        versions_df.groupBy(*BAR_KEY, "received_at")
        .agg(F.count("*").alias("copies"), F.max(issue_code).alias("flaw"))
        .withColumn(BLOCK_COLUMN, BAR_SERIES.block_of_row)
        .repartition(*BAR_SERIES.block_key)
        .groupBy(*BAR_SERIES.block_key, "open_time")
        .agg(
            expr("sum(copies) AS copies"),
            expr("count(*) AS versions"),
            expr("min(received_at) AS first_received_at"),
            expr("max_by(flaw, received_at) AS flaw"),
        )
        .withColumn("previous_time", lag("open_time").over(BAR_SERIES.within_block))
    )
    counts = {
        "raw_rows": F.sum("copies"),
        "repeated_rows": expr("sum(copies - versions)"),
        "bar_count": F.count("*"),
        "revised_bars": expr("count_if(versions > 1)"),
        "late_bars": count_if(
            gap_exceeds("open_time", "first_received_at", allowed_lateness)
        ),
        "incomplete_bars": expr(f"count_if(flaw = {_INCOMPLETE})"),
        "impossible_bars": expr(f"count_if(flaw = {_IMPOSSIBLE})"),
        "gaps": count_if(gap_exceeds("previous_time", "open_time", interval)),
    }
    block_stats_df = (
        bars_df.groupBy(*BAR_SERIES.block_key)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            expr("min(open_time) AS first_time"),
            expr("max(open_time) AS last_time"),
        )
        .withColumn("previous_time", lag("last_time").over(BAR_SERIES.across_blocks))
    )
    totals = {name: F.sum(name) for name in counts}
    totals["gaps"] += count_if(gap_exceeds("previous_time", "first_time", interval))
    return block_stats_df.groupBy("symbol").agg(
        *(total.alias(name) for name, total in totals.items()),
        expr("min(first_time) AS first_open_time"),
        expr("max(last_time) AS last_open_time"),
    )
