"""Load bulletins from the landing folder into the wholesale price table.

A run processes all its files as one batch, in this order:

1. `claim`: record the price table's high-water mark, then set the files' status to processing;
2. `store_rows`: write the rejected rows, then append the new prices;
3. `finish`: write each file's final status to the ledger;
4. `archive_loaded`: move the loaded files out of the landing folder.

Each step is idempotent, so `Mode.RESUME` can complete a run that was interrupted at any point
without losing or duplicating data.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    format_string,
    greatest,
    lit,
    when,
)

from pricewright.operators import bulletins
from pricewright.operators.first_load import summarize_load, compute_row_outcomes
from pricewright.operators.keyed import assign_ids
from pricewright.plans.lock import only_one_run
from pricewright.plans.tables import FILE_LEDGER, WHOLESALE_PRICES
from pricewright.schemas import WHOLESALE_KEY
from pricewright.session import Scratch
from pricewright.sources.landing import IS_BULLETIN, Folder, repartition_files
from pricewright.sources.sheets import SheetDecoder, decode_sheets, decode_text_export
from pricewright.sources.store import Store, TableSpec

log = logging.getLogger(__name__)

REJECTED_ROWS = TableSpec(
    "rejected_rows",
    "source_file string, product_name string, city_name string, report_date date, "
    "price double, variation double, reason string",
    WHOLESALE_PRICES.partitioning,
)

# The maximum price id when each file was first claimed. Prices from that file with a higher id
# were inserted by its load, across all attempts.
FIRST_CLAIMS = TableSpec("first_claims", "file_name string, last_price_id bigint")

IS_LOADED = "status IN ('success', 'completed_with_errors')"


class Mode(Enum):
    """Selects which bulletins a run processes.

    `RESUME` and `REPEAT` both process interrupted files as well as new ones. `RESUME` also handles
    files partially loaded by another program, and counts all rows stored under a file's name.
    `REPEAT` records the same counts as an uninterrupted `NEW` run.
    """

    NEW = auto()
    RESUME = auto()
    REPEAT = auto()
    RETRY_FAILED = auto()

    @property
    def condition(self) -> str:
        """The SQL predicate on ledger status that selects this mode's files."""
        conditions = {
            Mode.NEW: "status IS NULL",
            Mode.RETRY_FAILED: "status = 'failed'",
        }
        return conditions.get(self, "status IS NULL OR status = 'processing'")


def get_pending_files(
    files: DataFrame, ledger: DataFrame, mode: Mode = Mode.NEW
) -> DataFrame:
    """Return the bulletins to process in ``mode``, with their ledger ``id`` and ``row_count``."""
    entries = ledger.select("file_name", "id", "status", "row_count")
    return (
        files.filter(IS_BULLETIN)
        .join(entries, "file_name", "left")
        .filter(mode.condition)
    )


@dataclass(frozen=True)
class ClaimedFiles:
    """The ledger entries of a run's files, each with its ``arrival``, and their partitions."""

    entries: DataFrame
    count: int
    blocks: list[int]
    mode: Mode


@dataclass(frozen=True)
class LoadResult:
    """The per-file and per-row results of a run, and the month partitions of those rows.

    ``outcomes`` covers this attempt only. ``added`` has the ``source_file`` of every price
    inserted by this attempt or an interrupted one.
    """

    verdicts: DataFrame
    outcomes: DataFrame
    added: DataFrame
    months: list[int]


@dataclass(frozen=True)
class BulletinLoad:
    """Loads bulletins from a landing folder into a store."""

    store: Store
    landing: Folder
    archive: Folder
    decoder: SheetDecoder = decode_text_export
    layout: bulletins.Layout = bulletins.DEFAULT_LAYOUT

    def run(self, mode: Mode = Mode.NEW, files: DataFrame | None = None) -> None:
        """Run all four steps, unless another run holds the lock.

        By default, the files in the landing folder are loaded in name order. ``files`` can list
        others by ``file_name``, with a bigint ``arrival`` that sorts ahead of the name.
        """
        with Scratch(self.store.spark) as scratch:
            self.run_in(scratch, mode, files)

    def run_in(
        self, scratch: Scratch, mode: Mode = Mode.NEW, files: DataFrame | None = None
    ) -> LoadResult:
        """Like `run`, but return a result that stays readable until ``scratch`` is closed."""
        with only_one_run(self.store, "bulletins"):
            self.store.refresh()
            landing_files = scratch.keep(
                self.landing.list_files(self.store.spark).filter(IS_BULLETIN)
            )
            files = (
                landing_files.withColumn("arrival", expr("0L"))
                if files is None
                else files
            )
            claimed_files = self.claim(files, mode, scratch)
            load_result = self.store_rows(claimed_files, scratch)
            self.finish(claimed_files, load_result)
            self.archive_loaded(landing_files)
        return load_result

    def claim(self, files: DataFrame, mode: Mode, scratch: Scratch) -> ClaimedFiles:
        """Mark pending files as processing, keeping existing ids and clearing previous errors."""
        ledger = self.store.table(FILE_LEDGER)
        pending = get_pending_files(files, ledger.read(), mode).withColumnRenamed(
            "id", "known_id"
        )
        entries = (
            assign_ids(pending, ["file_name"], above=ledger.greatest("id"))
            .selectExpr(
                "coalesce(known_id, id) AS id",
                "file_name",
                "'processing' AS status",
                "timestamp(NULL) AS finished_at",
                "row_count",
                "string(NULL) AS error_message",
                "known_id IS NOT NULL AS was_known",
                "arrival",
            )
            .withColumn("processed_at", lit(datetime.now(UTC)))
        )
        entries, metrics = scratch.keep_and_measure(
            entries,
            files="count(*)",
            known="count_if(was_known)",
            blocks=FILE_LEDGER.partitions,
        )
        if metrics["files"]:
            last_price_id = lit(self.store.table(WHOLESALE_PRICES).greatest("id"))
            high_water_marks = entries.withColumn("last_price_id", last_price_id)
            self.store.table(FIRST_CLAIMS).insert_absent(
                high_water_marks, ["file_name"]
            )
        if metrics["known"]:
            ledger.upsert(entries, ["id"])
        elif metrics["files"]:
            ledger.append(entries)
        log.info(
            "Loading %(files)d bulletins, %(known)d of them not for the first time.",
            metrics,
        )
        return ClaimedFiles(entries, metrics["files"], metrics["blocks"], mode)

    def store_rows(self, claimed_files: ClaimedFiles, scratch: Scratch) -> LoadResult:
        """Read each claimed file once and insert the rows whose keys do not exist yet."""
        price_table = self.store.table(WHOLESALE_PRICES)
        rejects_table = self.store.table(REJECTED_ROWS)
        files = repartition_files(
            claimed_files.entries.select("file_name", "arrival"), claimed_files.count
        )
        sheets = decode_sheets(self.landing.read(files), self.decoder)
        values, months = price_table.stage(
            bulletins.extract_first_values(sheets, self.layout), scratch
        )
        outcomes, counts = scratch.keep_and_measure(
            compute_row_outcomes(
                bulletins.filter_valid_prices(values), price_table.read(months)
            ),
            inserted="count_if(outcome = 'inserted')",
            rejected="count_if(outcome = 'rejected')",
        )
        # Write rejects first: once a later file inserts the key, a restart marks the row skipped.
        if counts["rejected"]:
            rejected = outcomes.filter("outcome = 'rejected'")
            rejects_table.insert_absent(
                rejected, ["source_file", *WHOLESALE_KEY], months
            )
        if counts["inserted"]:
            inserted = outcomes.filter("outcome = 'inserted'")
            new_prices = inserted.withColumn("price", col("rounded_price"))
            price_table.append(
                assign_ids(new_prices, WHOLESALE_KEY, above=price_table.greatest("id"))
            )
        log.info("Inserted %(inserted)d prices and rejected %(rejected)d.", counts)
        high_water_marks = self.store.read(FIRST_CLAIMS).join(
            claimed_files.entries, "file_name", "left_semi"
        )
        added_since_claim = expr("source_file = file_name AND id > last_price_id")
        added = (
            price_table.read(months)
            .join(high_water_marks, added_since_claim, "left_semi")
            .select("source_file")
        )
        return LoadResult(bulletins.verdicts(values), outcomes, added, months)

    def finish(self, claimed_files: ClaimedFiles, load_result: LoadResult) -> None:
        """Write each claimed file's final status, row count and error message to the ledger.

        ``row_count`` is the number of rows added since the file was first claimed or, in
        `Mode.RESUME`, the total number of rows stored under its name.
        """
        if not claimed_files.count:
            return
        source_files = claimed_files.entries.selectExpr("file_name AS source_file")
        inserted = (
            self.store.read(WHOLESALE_PRICES)
            if claimed_files.mode is Mode.RESUME
            else load_result.added
        )
        rejected = self.store.table(REJECTED_ROWS).read(load_result.months)
        outcomes = rejected.withColumn("outcome", lit("rejected")).unionByName(
            inserted.selectExpr("source_file", "'inserted' AS outcome"),
            allowMissingColumns=True,
        )
        summary = summarize_load(source_files, outcomes).withColumnRenamed(
            "source_file", "file_name"
        )
        file_results = claimed_files.entries.join(
            load_result.verdicts, "file_name"
        ).join(summary, "file_name")
        ledger = self.store.table(FILE_LEDGER)
        unchanged_entries = ledger.read(claimed_files.blocks).join(
            claimed_files.entries, "id", "left_anti"
        )
        ledger.rewrite(
            unchanged_entries.unionByName(
                _build_final_ledger_entries(file_results, claimed_files.mode)
            )
        )

    def archive_loaded(self, landing_files: DataFrame) -> None:
        """Archive the landing files marked as loaded in the ledger by this run or an earlier one.

        A failed move leaves the file and its status unchanged, so the next run retries it.
        """
        loaded_files = self.store.read(FILE_LEDGER).filter(IS_LOADED)
        if failed_count := self.landing.move(
            landing_files.join(loaded_files, "file_name", "left_semi"), self.archive
        ):
            log.warning(
                "%d loaded bulletins could not be moved to the archive.", failed_count
            )


def _build_final_ledger_entries(file_results: DataFrame, mode: Mode) -> DataFrame:
    has_failed = col("verdict") != "ok"
    has_rejects = col("rejected_rows") > 0
    failure_messages = create_map(
        *(lit(text) for pair in bulletins.FAILURE_MESSAGES.items() for text in pair)
    )
    rejects_message = format_string(
        "Inserted %d rows and rejected %d. First error: %s for %s in %s.",
        "inserted_rows",
        "rejected_rows",
        "first_error",
        "first_error_product",
        "first_error_city",
    )
    previous_count = col("row_count") if mode is Mode.RETRY_FAILED else None
    status = when(has_failed, "failed").when(has_rejects, "completed_with_errors")
    failure_message = coalesce(failure_messages[col("verdict")], "verdict")
    error_message = when(has_failed, failure_message).when(has_rejects, rejects_message)
    return file_results.select(
        "id",
        "file_name",
        status.otherwise("success").alias("status"),
        "processed_at",
        greatest("processed_at", lit(datetime.now(UTC))).alias("finished_at"),
        when(has_failed, previous_count)
        .otherwise(col("inserted_rows"))
        .alias("row_count"),
        error_message.alias("error_message"),
    )
