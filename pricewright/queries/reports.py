"""Reports and consistency checks over the stored food prices."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import price_reports
from pricewright.sources.inputs import load


def commodity_price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price trend indicators and direction labels per product and city."""
    return price_reports.compute_price_indicators(load(spark, data_dir, "city_prices"))


def latest_wholesale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest wholesale price per product and city, with its staleness in days."""
    return price_reports.get_latest_wholesale_prices(
        load(spark, data_dir, "wholesale_prices")
    )


def check_reported_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reported variation with the variation computed from the stored prices."""
    return price_reports.check_variations(load(spark, data_dir, "wholesale_prices"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's monthly price range as a baseline for validating new bulletins."""
    return price_reports.estimate_monthly_price_ranges(
        load(spark, data_dir, "wholesale_prices")
    )


def reconcile_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile service and bulletin prices, flagging matches, mismatches and missing values."""
    return price_reports.reconcile_sources(*_load_price_tables(spark, data_dir))


def approx_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products, cities and series per feed and month."""
    return price_reports.estimate_monthly_coverage(*_load_price_tables(spark, data_dir))


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's ledger entry with the price rows loaded from that file."""
    ledger = load(spark, data_dir, "file_ledger")
    return price_reports.reconcile_ledger(
        ledger, load(spark, data_dir, "wholesale_prices")
    )


def _load_price_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "city_prices"), load(
        spark, data_dir, "wholesale_prices"
    )
