"""Queries for parsing and ingesting wholesale bulletins and auditing the file ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricewright.operators import bulletins, first_load
from pricewright.plans.bulletin_load import Mode, get_pending_files
from pricewright.plans.tables import FILE_LEDGER, WHOLESALE_PRICES
from pricewright.queries.snapshot import restore_bulletin_job, restore_landing
from pricewright.schemas import WHOLESALE_KEY
from pricewright.session import Scratch, materialize
from pricewright.sources.inputs import load
from pricewright.sources.landing import IS_BULLETIN
from pricewright.sources.sheets import (
    SheetDecoder,
    decode_sheets,
    decode_text_export,
    decode_workbook,
    explode_sheet_cells,
)


def discover_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the next run's backlog: bulletins in the landing folder that are not in the ledger."""
    listing = load(spark, data_dir, "landing_files", parsed=False).selectExpr(
        "file_name", "modified_at", "bigint(coalesce(length(content), 0)) AS size_bytes"
    )
    return get_pending_files(listing, load(spark, data_dir, "file_ledger")).select(
        *listing.columns
    )


def decode_sheet_cells(
    spark: SparkSession, data_dir: str, decoder: SheetDecoder = decode_text_export
) -> DataFrame:
    """Return the non-blank cells of all sheets in the landing folder."""
    files = restore_landing(spark, data_dir).read_bulletins(spark)
    return explode_sheet_cells(decode_sheets(files, decoder))


def decode_xls_workbooks(
    spark: SparkSession, data_dir: str, decoder: SheetDecoder = decode_workbook
) -> DataFrame:
    """Return the non-blank cells from the first sheet of each landed binary workbook."""
    files = load(spark, data_dir, "landing_workbooks").filter(IS_BULLETIN)
    return explode_sheet_cells(decode_sheets(files, decoder))


def melt_bulletin_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every sheet to long format: one raw value per product row and city column."""
    return bulletins.melt(_load_sheets(spark, data_dir))


def bulletin_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's price and variation per product and city, before load rules apply."""
    return bulletins.filter_valid_prices(
        bulletins.extract_first_values(_load_sheets(spark, data_dir))
    ).drop("arrival")


def validate_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's report date and validation result, including any failure reason."""
    return bulletins.verdicts(
        bulletins.extract_first_values(_load_sheets(spark, data_dir))
    )


def bulletin_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each new file's inserted, skipped and rejected row counts and its first error."""
    files = _pending(spark, data_dir).selectExpr("file_name AS source_file")
    return first_load.summarize_load(files, _preview_row_outcomes(spark, data_dir))


def ignored_bulletin_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices in new files that differ from the stored values but would be skipped."""
    return first_load.find_ignored_corrections(_preview_row_outcomes(spark, data_dir))


def ingest_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new bulletins and return the wholesale price table."""
    job = restore_bulletin_job(spark, data_dir)
    job.run()
    return job.store.read(WHOLESALE_PRICES)


def audit_bulletin_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new bulletins and return the file ledger."""
    job = restore_bulletin_job(spark, data_dir)
    job.run()
    return job.store.read(FILE_LEDGER)


def bulletin_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new bulletins and return the outcome of each row."""
    load_result = restore_bulletin_job(spark, data_dir).run_in(Scratch(spark))
    return load_result.outcomes.select(
        "source_file", *WHOLESALE_KEY, "price", "outcome", "reason"
    )


def archive_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new bulletins and return each file's final location and status."""
    job = restore_bulletin_job(spark, data_dir)
    job.run()
    landing_files, archived_files = (
        folder.list_files(spark, recursive=True).withColumn("location", lit(location))
        for location, folder in (("landing", job.landing), ("archive", job.archive))
    )
    files = landing_files.union(archived_files).join(
        job.store.read(FILE_LEDGER), "file_name", "left"
    )
    return files.select("file_name", "status", "location", "size_bytes")


def resume_bulletin_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted loads, ingest new files, and return a summary per file."""
    job = restore_bulletin_job(spark, data_dir)
    load_result = job.run_in(Scratch(spark), Mode.RESUME)
    insert_counts = load_result.added.groupBy(
        col("source_file").alias("file_name")
    ).count()
    inserted_rows_expr = (
        "if(status = 'failed', NULL, coalesce(count, 0)) AS inserted_rows"
    )
    return (
        _pending(spark, data_dir, Mode.RESUME)
        .selectExpr("file_name", "id IS NOT NULL AS resumed")
        .join(job.store.read(FILE_LEDGER), "file_name")
        .join(insert_counts, "file_name", "left")
        .selectExpr("file_name", "resumed", "status", inserted_rows_expr, "row_count")
    )


def retry_failed_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the failed files and return their resulting ledger entries."""
    job = restore_bulletin_job(spark, data_dir)
    load_result = job.run_in(Scratch(spark), Mode.RETRY_FAILED)
    failed_entries = load(spark, data_dir, "file_ledger").filter(
        Mode.RETRY_FAILED.condition
    )
    return (
        job.store.read(FILE_LEDGER)
        .join(failed_entries, "id", "left_semi")
        .join(load_result.verdicts, "file_name", "left")
        .selectExpr(
            "file_name",
            "id",
            "verdict IS NOT NULL AS retried",
            "status",
            "row_count",
            "error_message IS NOT NULL AS has_error",
        )
    )


def _load_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_sheets(load(spark, data_dir, "landing_files").filter(IS_BULLETIN))


def _pending(spark: SparkSession, data_dir: str, mode: Mode = Mode.NEW) -> DataFrame:
    files = load(spark, data_dir, "landing_files")
    ledger = load(spark, data_dir, "file_ledger")
    return get_pending_files(files, ledger, mode)


def _preview_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load outcome of each row in the new files as a dry run."""
    values = bulletins.extract_first_values(decode_sheets(_pending(spark, data_dir)))
    candidates = materialize(bulletins.filter_valid_prices(values))
    return first_load.compute_row_outcomes(
        candidates, load(spark, data_dir, "wholesale_prices")
    )
