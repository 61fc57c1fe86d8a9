"""Set up the store and run the scheduled jobs end to end."""

from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pricewright.plans.ingestion_jobs import JOBS, JobSettings, run_jobs
from pricewright.plans.tables import (
    CITY_PRICES,
    PRICE_TABLES,
    create_price_tables,
    describe_price_tables,
)
from pricewright.queries.snapshot import restore_bulletin_job, restore_store
from pricewright.session import create_local_dataframe, new_workspace_path
from pricewright.sources.store import Store


def setup_price_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the price tables, rerun table creation, and return column statistics."""
    reopened_store = Store(spark, restore_store(spark, data_dir, *PRICE_TABLES).root)
    create_price_tables(reopened_store)
    return describe_price_tables(reopened_store)


def run_ingestion_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three ingestion jobs as ``pricewright ingest`` does, and return its report."""
    bulletin_job = restore_bulletin_job(spark, data_dir, CITY_PRICES)
    settings = JobSettings(
        pages=f"{data_dir}/kline_pages.parquet",
        bars=new_workspace_path(spark),
        responses=f"{data_dir}/price_responses.parquet",
        landing=bulletin_job.landing.location,
        archive=bulletin_job.archive.location,
        store=bulletin_job.store.root,
        # Snapshot inputs are static, so there is no need to wait between retries.
        retry_delay=timedelta(0),
    )
    reports = [asdict(report) for report in run_jobs(spark, list(JOBS), settings)]
    schema = "job string, status string, rows_before bigint, rows_after bigint"
    return create_local_dataframe(spark, reports, schema)
