"""Reports and consistency checks over the two stored price tables and the file ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, min_by, trunc, when

from pricewright.functions.numbers import nan_to_null
from pricewright.operators.features import INDICATORS
from pricewright.operators.indicators import with_indicators
from pricewright.operators.keyed import get_latest_per_key, join_lookup
from pricewright.operators.price_merge import HAS_KEY
from pricewright.operators.series import Series, apply_series_functions, previous_row
from pricewright.operators.sketches import approx_distinct, estimate_value_ranges
from pricewright.schemas import CITY_PRICE_KEY, WHOLESALE_KEY

CITY_SERIES = Series.by_date(["product_code", "city_name"], "capture_date")
WHOLESALE_SERIES = Series.by_date(["product_name", "city_name"], "report_date")

# Bulletins report variations to two decimal places, so allow this much rounding error.
VARIATION_TOLERANCE = 0.0101

_WRITE_ORDER = ("created_at", "id")


def compute_price_indicators(city_prices_df: DataFrame) -> DataFrame:
    """Compute the trend indicators and ``target`` of each product's price series in each city."""
    quotes_df = city_prices_df.filter(HAS_KEY).select(
        *CITY_PRICE_KEY, "average_price", *_WRITE_ORDER
    )
    latest_df = (
        get_latest_per_key(quotes_df, CITY_PRICE_KEY, _WRITE_ORDER)
        .drop(*_WRITE_ORDER)
        .dropna()
    )
    indicators_df = with_indicators(
        latest_df, CITY_SERIES.keys, "capture_date", "average_price"
    )
    return indicators_df.select(*latest_df.columns, *INDICATORS, "target")


def get_latest_wholesale_prices(wholesale_df: DataFrame) -> DataFrame:
    """Return each product's latest price per city, and how far it lags that city's last report."""
    latest_df = wholesale_df.groupBy("product_name", "city_name").agg(
        expr(
            "max_by((report_date, price, variation, source_file), (report_date, id)) AS latest"
        ),
        expr("count(*) AS quoted_days"),
    )
    city_dates_df = wholesale_df.groupBy("city_name").agg(
        expr("max(report_date) AS city_date")
    )
    return join_lookup(latest_df, city_dates_df, ["city_name"]).selectExpr(
        "product_name",
        "city_name",
        "latest.*",
        "quoted_days",
        "datediff(city_date, latest.report_date) AS days_stale",
    )


def check_variations(
    wholesale_df: DataFrame, tolerance: float = VARIATION_TOLERANCE
) -> DataFrame:
    """Compare each reported variation with the change since the previous stored price.

    Rows are deduplicated by key, keeping the first one loaded (lowest id). ``mismatch`` is null
    unless the two rows are from consecutive market days.
    """
    quotes_df = wholesale_df.groupBy(*WHOLESALE_KEY).agg(
        min_by("price", "id").alias("price"),
        min_by(nan_to_null("variation"), "id").alias("variation"),
    )
    gap_days = "datediff(report_date, previous_date)"
    is_consecutive = f"{gap_days} = 1 OR ({gap_days} = 3 AND weekday(report_date) = 0)"
    return (
        apply_series_functions(
            quotes_df, WHOLESALE_SERIES, before=previous_row("report_date", "price")
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            *quotes_df.columns,
            "before.report_date AS previous_date",
            "before.price AS previous_price",
            "try_divide(double(price - before.price), double(before.price)) AS implied_variation",
        )
        .withColumn(
            "mismatch",
            when(
                expr(is_consecutive),
                expr("abs(variation - implied_variation)") > tolerance,
            ),
        )
    )


def reconcile_sources(city_prices_df: DataFrame, wholesale_df: DataFrame) -> DataFrame:
    """Reconcile service prices with bulletin prices by product name, city and day."""
    key_cols = ("product_name", "city_name", "price_date")
    service_df = city_prices_df.selectExpr(
        "product_name",
        "city_name",
        "capture_date AS price_date",
        "average_price",
        *_WRITE_ORDER,
    ).dropna()
    bulletins_df = wholesale_df.selectExpr(
        *key_cols[:2], "report_date AS price_date", "price", "id"
    )
    return (
        service_df.unionByName(bulletins_df, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            _latest_non_null_price("average_price").alias("service_price"),
            _latest_non_null_price("price").alias("bulletin_price"),
        )
        .selectExpr(
            "*",
            "service_price - bulletin_price AS difference",
            """CASE WHEN bulletin_price IS NULL THEN 'service_only'
                    WHEN service_price IS NULL THEN 'bulletin_only'
                    WHEN service_price = bulletin_price THEN 'equal'
                    ELSE 'different' END AS finding""",
        )
    )


def reconcile_ledger(ledger_df: DataFrame, wholesale_df: DataFrame) -> DataFrame:
    """Reconcile each file's ledger entry with the number of rows stored from that file."""
    stored_counts_df = wholesale_df.groupBy(
        col("source_file").alias("file_name")
    ).count()
    return ledger_df.join(stored_counts_df, "file_name", "full").selectExpr(
        "file_name",
        "status",
        "row_count AS logged_rows",
        "coalesce(count, 0) AS stored_rows",
        """CASE WHEN status IS NULL THEN 'unlogged'
                WHEN status = 'processing' THEN 'interrupted'
                WHEN coalesce(count, 0) != coalesce(row_count, 0) THEN 'count_mismatch'
                ELSE 'consistent' END AS finding""",
    )


def estimate_monthly_price_ranges(wholesale_df: DataFrame) -> DataFrame:
    """Estimate each product's price range per month, across all cities."""
    with_month_df = wholesale_df.withColumn(
        "month_start", trunc("report_date", "month")
    )
    return estimate_value_ranges(
        with_month_df, ["product_name", "month_start"], "price"
    ).withColumnsRenamed(
        {"row_count": "quotes", "min_value": "min_price", "max_value": "max_price"}
    )


def estimate_monthly_coverage(
    city_prices_df: DataFrame, wholesale_df: DataFrame
) -> DataFrame:
    """Estimate how many products, cities and series each feed covers per month."""

    def normalize_feed(
        prices_df: DataFrame, feed_name: str, date_col: str
    ) -> DataFrame:
        return prices_df.dropna(subset=[date_col]).selectExpr(
            f"'{feed_name}' AS feed",
            f"trunc({date_col}, 'MM') AS month_start",
            "product_name",
            "city_name",
        )

    return (
        normalize_feed(city_prices_df, "service", "capture_date")
        .union(normalize_feed(wholesale_df, "bulletin", "report_date"))
        .groupBy("feed", "month_start")
        .agg(
            count("*").alias("row_count"),
            approx_distinct("product_name").alias("products"),
            approx_distinct("city_name").alias("cities"),
            approx_distinct("product_name", "city_name").alias("series"),
        )
    )


def _latest_non_null_price(price_col: str) -> Column:
    return expr(
        f"max_by({price_col}, (created_at, id)) FILTER (WHERE {price_col} IS NOT NULL)"
    )
