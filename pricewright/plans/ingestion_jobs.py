"""The three ingestion jobs that a scheduler starts by name."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from time import sleep

from pyspark.sql import SparkSession

from pricewright.plans.bar_refresh import refresh_bars
from pricewright.plans.bulletin_load import BulletinLoad, Mode
from pricewright.plans.price_sync import sync_prices
from pricewright.plans.tables import CITY_PRICES, WHOLESALE_PRICES
from pricewright.session import run_concurrently
from pricewright.sources.exchange import read_bars_csv
from pricewright.sources.inputs import read_input
from pricewright.sources.klines import HISTORY_START
from pricewright.sources.landing import Folder
from pricewright.sources.paths import SharedPath
from pricewright.sources.sheets import SheetDecoder, decode_workbook_or_export
from pricewright.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobSettings:
    """Input and output locations and run options. Each job needs only some of the locations."""

    pages: str | None = None
    bars: str | None = None
    responses: str | None = None
    landing: str | None = None
    archive: str | None = None
    store: str | None = None
    schema: str | None = None
    input_format: str = "parquet"
    start: datetime = HISTORY_START
    symbols: Sequence[str] | None = None
    mode: Mode = Mode.NEW
    decoder: SheetDecoder = decode_workbook_or_export
    retry_delay: timedelta = timedelta(minutes=60)


@dataclass(frozen=True)
class Job:
    """A job's entry point, target row counter, required locations and retry limit."""

    run: Callable[[SparkSession, JobSettings], None]
    count_rows: Callable[[SparkSession, JobSettings], int]
    locations: tuple[str, ...]
    retries: int = 0


@dataclass(frozen=True)
class JobReport:
    """A job's target row counts before and after a run. ``status`` is success or error."""

    job: str
    status: str
    rows_before: int | None
    rows_after: int | None


def _ingest_bars(spark: SparkSession, settings: JobSettings) -> None:
    pages = read_input(spark, settings.pages, "kline_pages", settings.input_format)
    refresh_bars(pages, settings.bars, settings.start, settings.symbols)


def _sync_prices(spark: SparkSession, settings: JobSettings) -> None:
    responses = read_input(
        spark, settings.responses, "price_responses", settings.input_format
    )
    sync_prices(_store(spark, settings), responses)


def _ingest_bulletins(spark: SparkSession, settings: JobSettings) -> None:
    folders = Folder.at(spark, settings.landing), Folder.at(spark, settings.archive)
    BulletinLoad(_store(spark, settings), *folders, settings.decoder).run(settings.mode)


def _count_bars(spark: SparkSession, settings: JobSettings) -> int:
    exists = SharedPath(spark, settings.bars).exists()
    return read_bars_csv(spark, settings.bars).count() if exists else 0


def _count_city_prices(spark: SparkSession, settings: JobSettings) -> int:
    return _store(spark, settings).read(CITY_PRICES).count()


def _count_wholesale_prices(spark: SparkSession, settings: JobSettings) -> int:
    return _store(spark, settings).read(WHOLESALE_PRICES).count()


def _store(spark: SparkSession, settings: JobSettings) -> Store:
    return Store(spark, settings.store, settings.schema)


JOBS = {
    "ingest_bars": Job(_ingest_bars, _count_bars, ("pages", "bars")),
    "sync_prices": Job(
        _sync_prices, _count_city_prices, ("responses", "store"), retries=3
    ),
    "ingest_bulletins": Job(
        _ingest_bulletins, _count_wholesale_prices, ("landing", "archive", "store")
    ),
}


def run_jobs(
    spark: SparkSession, job_names: Sequence[str], settings: JobSettings
) -> list[JobReport]:
    """Run the named `JOBS` concurrently. A failed job is reported without blocking the others."""
    tasks = [
        partial(_run_job, spark, name, settings) for name in dict.fromkeys(job_names)
    ]
    return run_concurrently(spark, tasks)


def _run_job(spark: SparkSession, name: str, settings: JobSettings) -> JobReport:
    job, rows_before = JOBS[name], None
    for attempt in range(job.retries + 1):
        if attempt:
            sleep(settings.retry_delay.total_seconds())
        try:
            if rows_before is None:
                rows_before = job.count_rows(spark, settings)
            job.run(spark, settings)
            return JobReport(
                name, "success", rows_before, job.count_rows(spark, settings)
            )
        except Exception:
            log.exception(
                "Attempt %d of %d at %s failed.", attempt + 1, job.retries + 1, name
            )
    return JobReport(name, "error", rows_before, None)
