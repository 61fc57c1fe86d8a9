"""Tests for upserting price responses and staged batches into the price table."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from pricewright.plans import price_sync
from pricewright.plans.tables import CITY_PRICES, import_existing_rows
from pricewright.queries import streams
from pricewright.sources.inputs import load
from tests.support import plain_prices as plain
from tests.support.odd_rows import DAY, HOUR, NOON, make_envelope, record
from tests.support.snapshot import (
    assert_same_rows,
    create_df,
    select_columns,
    collect_rows,
    mask_new_ids,
)

STORED_PRICES = [
    (1, 1, "Papa", "Cali", DAY, Decimal("1500.00"), NOON),
    (2, 2, "Yuca", "Cali", DAY - timedelta(days=90), Decimal("900.00"), NOON),
]


@pytest.fixture
def stocked(spark, store):
    import_existing_rows(
        store, {CITY_PRICES: create_df(spark, "city_prices", STORED_PRICES)}
    )
    return store


@pytest.mark.parametrize("query", [streams.stream_price_sync])
def test_sync_matches_applying_responses_sequentially(snapshot, query):
    existing_rows = snapshot.table("city_prices")
    expected = plain.sync_prices(existing_rows, snapshot.table("price_responses"))
    assert_same_rows(mask_new_ids(snapshot.run(query), existing_rows), expected)


def test_rejected_responses_are_logged_without_modifying_table(spark, stocked):
    files_before = stocked.read(CITY_PRICES).inputFiles()
    responses = [(1, NOON, make_envelope(record(), record())), (2, NOON, None)]

    assert (
        price_sync.sync_prices(stocked, create_df(spark, "price_responses", responses))
        == 0
    )

    statuses = {
        r["response_id"]: r["status"]
        for r in collect_rows(stocked.read(price_sync.RESPONSE_LOG))
    }
    assert statuses == {1: "repeated_key", 2: "malformed"}
    assert stocked.read(CITY_PRICES).inputFiles() == files_before


def test_upsert_rewrites_only_affected_partitions_once_and_quarantines_invalid_rows(
    spark, stocked
):
    next_day_batch = [(1, 1, "Papa", "Cali", DAY.replace(day=5), 1.0)]
    price_sync.upsert_batch(
        stocked, create_df(spark, "staged_prices", next_day_batch), NOON
    )
    files_before = set(stocked.read(CITY_PRICES).inputFiles())
    batch = [
        (1, 1, "Papa criolla", "Cali", DAY, 1550.555),
        (2, 3, "Ajo", "Cali", DAY, 1e8),
    ]

    price_sync.upsert_batch(
        stocked, create_df(spark, "staged_prices", batch), NOON + HOUR
    )

    [replaced_file] = files_before - set(stocked.read(CITY_PRICES).inputFiles())
    assert "day=20250704" in replaced_file and len(files_before) == 3
    assert not list(
        Path(stocked.path("journal").removeprefix("file:")).rglob("*.parquet")
    )
    [updated] = collect_rows(price_sync.read_prices(stocked).filter("id = 1"))
    assert (updated["average_price"], updated["created_at"]) == (
        Decimal("1550.56"),
        NOON + HOUR,
    )
    quarantined = select_columns(
        collect_rows(stocked.read(price_sync.UNFIT_RECORDS)), "record_id", "reason"
    )
    assert quarantined == [{"record_id": 2, "reason": "price_overflow"}]


def test_strict_upsert_leaves_table_unchanged_for_empty_or_invalid_batch(
    spark, stocked
):
    files_before = stocked.read(CITY_PRICES).inputFiles()
    price_sync.upsert_batch(
        stocked, create_df(spark, "staged_prices", []), NOON, strict=True
    )
    invalid_batches = {
        "repeats the key": [
            (1, 1, "Papa", "Cali", DAY, 1.0),
            (2, 1, "Papa", "Cali", DAY, 2.0),
        ],
        "text_too_long": [(1, 1, "x" * 256, "Cali", DAY, 1.0)],
    }
    for error_pattern, batch in invalid_batches.items():
        with pytest.raises(price_sync.StrictMergeError, match=error_pattern):
            price_sync.upsert_batch(
                stocked, create_df(spark, "staged_prices", batch), NOON, strict=True
            )
    assert stocked.read(CITY_PRICES).inputFiles() == files_before


def test_purge_removes_only_null_key_duplicates_and_is_idempotent(spark, stocked):
    duplicates = [
        (row_id, None, "Lulo", "Cali", DAY, Decimal(10), NOON) for row_id in (3, 4)
    ]
    import_existing_rows(
        stocked, {CITY_PRICES: create_df(spark, "city_prices", duplicates)}
    )

    assert [
        row["id"] for row in collect_rows(price_sync.purge_null_key_duplicates(stocked))
    ] == [3]
    assert price_sync.purge_null_key_duplicates(stocked).isEmpty()
    expected = collect_rows(
        create_df(spark, "city_prices", [*STORED_PRICES, duplicates[1]])
    )
    assert_same_rows(collect_rows(price_sync.read_prices(stocked)), expected)
