"""Sync the city price table from the price service or from an extracted batch."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricewright.operators.price_merge import (
    HAS_KEY,
    batch_records,
    check_batch,
    merge_prices,
    null_key_repeats,
)
from pricewright.operators.price_records import get_accepted_records, validate_responses
from pricewright.plans.tables import CITY_PRICES
from pricewright.schemas import CITY_PRICE_KEY, INPUT_SCHEMAS, column_names
from pricewright.session import Scratch
from pricewright.sources.price_xml import flatten_responses
from pricewright.sources.store import Store, TableSpec

log = logging.getLogger(__name__)

_RESPONSE = "response_id bigint, fetched_at timestamp, status string, record_count int"

STAGED_RECORDS = TableSpec(
    "staged_records",
    "product_code bigint, product_name string, city_name string, capture_date date, "
    "average_price decimal(10,2), created_at timestamp, response_id bigint, record_idx bigint",
)
STAGED_RESPONSES = TableSpec("staged_responses", _RESPONSE)
# All processed responses. Any status other than ok is the rejection reason.
RESPONSE_LOG = TableSpec("response_log", _RESPONSE)
UNFIT_RECORDS = TableSpec(
    "unfit_records",
    f"{INPUT_SCHEMAS['staged_prices']}, reason string, load_time timestamp",
)


class StrictMergeError(ValueError):
    """A batch contains a duplicate key or an invalid record, so nothing was merged."""


def sync_prices(store: Store, responses: DataFrame) -> int:
    """Apply unprocessed responses and return the number of records staged.

    Each step is idempotent and passes its output through the store, so an interrupted sync can
    be recovered by running it again.
    """
    staged_count = stage_responses(store, responses)
    if staged_count:
        merge_staged(store)
    log_staged_responses(store)
    return staged_count


def stage_responses(store: Store, responses: DataFrame) -> int:
    """Overwrite the staging tables with responses not yet logged and their accepted records."""
    store.table(CITY_PRICES)
    pending = responses.join(
        store.table(RESPONSE_LOG).read(), "response_id", "left_anti"
    )
    status_table = store.table(STAGED_RESPONSES)
    with Scratch(store.spark) as scratch:
        records = scratch.keep(flatten_responses(pending))
        response_count = status_table.replace(validate_responses(records))
        staged_count = store.table(STAGED_RECORDS).replace(
            get_accepted_records(records, status_table.read())
        )
    log.info("Staged %d records from %d responses.", staged_count, response_count)
    return staged_count


def merge_staged(store: Store) -> None:
    """Upsert the staged records into the price table."""
    _upsert_prices(store, store.read(STAGED_RECORDS))


def log_staged_responses(store: Store) -> None:
    """Record the staged responses as processed, including any rejection reasons."""
    store.table(RESPONSE_LOG).insert_absent(
        store.read(STAGED_RESPONSES), ["response_id"]
    )


def upsert_batch(
    store: Store, batch: DataFrame, load_time: datetime, strict: bool = False
) -> None:
    """Upsert an extracted batch, keeping the record with the highest ``record_id`` per key.

    Records that are invalid for the table are quarantined in `UNFIT_RECORDS`. With ``strict``, an
    invalid record or a duplicate key raises `StrictMergeError` instead.
    """
    invalid_records = check_batch(batch).filter("reason IS NOT NULL")
    if strict:
        if record := invalid_records.first():
            raise StrictMergeError(
                f"Record {record.record_id} is unfit: {record.reason}."
            )
        key_counts = batch.filter(HAS_KEY).groupBy(*CITY_PRICE_KEY).count()
        if duplicate_key := key_counts.filter("count > 1").drop("count").first():
            raise StrictMergeError(
                f"The batch repeats the key {duplicate_key.asDict()}."
            )
    quarantined = invalid_records.withColumn("load_time", lit(load_time))
    store.table(UNFIT_RECORDS).insert_absent(quarantined, ["load_time", "record_id"])
    _upsert_prices(store, batch_records(batch, load_time))


def purge_null_key_duplicates(store: Store) -> DataFrame:
    """Delete the duplicates found by `null_key_repeats` from the price table and return them."""
    table = store.table(CITY_PRICES)
    duplicates, partitions = table.stage(
        null_key_repeats(table.read()), Scratch(store.spark)
    )
    if partitions:
        table.rewrite(table.read(partitions).join(duplicates, "id", "left_anti"))
    return duplicates.select("id", "created_at", "kept_id")


def read_prices(store: Store) -> DataFrame:
    """Read the city price table without its internal metadata columns."""
    return store.read(CITY_PRICES).select(*column_names(INPUT_SCHEMAS["city_prices"]))


def _upsert_prices(store: Store, records: DataFrame) -> None:
    table = store.table(CITY_PRICES)
    if partitions := table.partitions_of(records):
        table.rewrite(
            merge_prices(table.read(partitions), records, table.greatest("id"))
        )
