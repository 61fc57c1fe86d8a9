"""Compare bulletin queries with a reference that parses and loads sheets sequentially."""

from collections import Counter

import pytest

from pricewright.queries import bulletins, streams
from pricewright.schemas import WHOLESALE_KEY
from tests.support import plain_prices as plain
from tests.support.snapshot import assert_same_rows, select_columns, mask_new_ids


@pytest.fixture(scope="module")
def sheets(snapshot):
    return plain.read_sheets(snapshot.table("landing_files"))


@pytest.fixture(scope="module")
def ledger(snapshot):
    return {entry["file_name"]: entry for entry in snapshot.table("file_ledger")}


@pytest.fixture(scope="module")
def stored(snapshot):
    return snapshot.table("wholesale_prices")


@pytest.fixture(scope="module")
def load(sheets, ledger, stored):
    return plain.WholesaleLoad(stored, filter_by_status(sheets, ledger, None))


def filter_by_status(sheets, ledger, *statuses):
    return [
        sheet
        for sheet in sheets
        if ledger.get(sheet.name, {}).get("status") in statuses
    ]


def test_decode_sheet_cells(snapshot, sheets):
    expected = []
    for sheet in sheets:
        error = "undecodable" if sheet.verdict == "undecodable" else None
        expected += [
            {"source_file": sheet.name, "row_idx": row, "col_idx": col}
            | {"value": value, "error": error}
            for (row, col), value in (
                {(-1, -1): None} if error else sheet.cells
            ).items()
        ]
    assert_same_rows(snapshot.run(bulletins.decode_sheet_cells), expected)


def test_melt_bulletin_cells(snapshot, sheets):
    expected = [cell for sheet in sheets for cell in sheet.melted]
    assert_same_rows(snapshot.run(bulletins.melt_bulletin_cells), expected)


def test_price_rows(snapshot, sheets):
    expected = [row for sheet in sheets for row in sheet.prices]
    assert_same_rows(snapshot.run(bulletins.bulletin_price_rows), expected)


def test_validate_bulletins(snapshot, sheets):
    expected = [
        {"file_name": sheet.name, "verdict": sheet.verdict}
        | {"report_date": sheet.date, "priced_rows": len(sheet.prices)}
        for sheet in sheets
    ]
    assert_same_rows(snapshot.run(bulletins.validate_bulletins), expected)


def test_row_outcomes(snapshot, load):
    expected = select_columns(
        load.outcomes, "source_file", *WHOLESALE_KEY, "price", "outcome", "reason"
    )
    assert_same_rows(snapshot.run(bulletins.bulletin_row_outcomes), expected)


def test_load_summary(snapshot, load):
    expected = []
    for name, file in load.files.items():
        counts = Counter(row["outcome"] for row in file["outcomes"])
        first_error = next(
            (row for row in file["outcomes"] if row["outcome"] == "rejected"), {}
        )
        expected.append(
            {
                "source_file": name,
                "candidate_rows": counts.total(),
                **{
                    f"{kind}_rows": counts[kind]
                    for kind in ("inserted", "skipped", "rejected")
                },
                "first_error": first_error.get("reason"),
                "first_error_product": first_error.get("product_name"),
                "first_error_city": first_error.get("city_name"),
            }
        )
    assert_same_rows(snapshot.run(bulletins.bulletin_load_summary), expected)


def test_ignored_corrections(snapshot, load):
    expected = [
        select_columns([row], "source_file", *WHOLESALE_KEY)[0]
        | {
            "offered_price": new_price,
            "kept_price": existing["price"],
            "kept_file": existing["source_file"],
        }
        for row in load.outcomes
        if (existing := row["holder"])
        if (new_price := plain.round_to_cents(row["price"]))
        not in (None, existing["price"])
    ]
    assert_same_rows(snapshot.run(bulletins.ignored_bulletin_corrections), expected)


def test_ingest_matches_sequential_load(snapshot, load, stored):
    assert_same_rows(
        mask_new_ids(snapshot.run(bulletins.ingest_bulletins), stored), load.table
    )


def test_stream_loads_files_in_arrival_order(snapshot, sheets, ledger, stored):
    sorted_sheets = sorted(
        filter_by_status(sheets, ledger, None), key=lambda sheet: sheet.modified_at
    )
    actual = mask_new_ids(snapshot.run(streams.stream_bulletins), stored)
    assert_same_rows(actual, plain.WholesaleLoad(stored, sorted_sheets).table)


def test_ingest_appends_ledger_entries(snapshot, load, ledger):
    entries = mask_new_ids(
        snapshot.run(bulletins.audit_bulletin_ingest), ledger.values()
    )
    assert_same_rows([entry for entry in entries if entry["id"]], list(ledger.values()))
    new_entries = [entry for entry in entries if not entry["id"]]
    expected = [{"file_name": name, **file} for name, file in load.files.items()]
    columns = ("file_name", "status", "row_count")
    assert_same_rows(
        select_columns(new_entries, *columns), select_columns(expected, *columns)
    )
    for entry in new_entries:
        assert entry["processed_at"] <= entry["finished_at"]
        assert (entry["error_message"] is None) == (entry["status"] == "success")


def test_archives_only_loaded_files(snapshot, load, ledger):
    expected = []
    for file in snapshot.table("landing_files"):
        name = file["file_name"]
        status = (ledger | load.files).get(name, {}).get("status")
        is_archived = plain.is_bulletin(name) and status in (
            "success",
            "completed_with_errors",
        )
        size = len(file["content"] or "")
        file_info = {
            "location": "archive" if is_archived else "landing",
            "size_bytes": size,
        }
        expected.append({"file_name": name, "status": status, **file_info})
    assert_same_rows(snapshot.run(bulletins.archive_bulletins), expected)


def test_resumes_interrupted_ingest(snapshot, sheets, ledger, stored):
    load = plain.WholesaleLoad(
        stored, filter_by_status(sheets, ledger, None, "processing")
    )
    row_counts = Counter(row["source_file"] for row in load.table)
    expected = [
        {
            "file_name": name,
            "resumed": name in ledger,
            "status": file["status"],
            "inserted_rows": file["row_count"],
            "row_count": None if file["status"] == "failed" else row_counts[name],
        }
        for name, file in load.files.items()
    ]
    assert_same_rows(snapshot.run(bulletins.resume_bulletin_ingest), expected)


def test_retries_failed_files(snapshot, sheets, ledger, stored):
    load = plain.WholesaleLoad(stored, filter_by_status(sheets, ledger, "failed"))
    expected = []
    for name, entry in ledger.items():
        if entry["status"] != "failed":
            continue
        had_error = entry["error_message"] is not None
        row = entry | {"retried": name in load.files, "has_error": had_error}
        if file := load.files.get(name):
            row |= {"status": file["status"], "has_error": file["status"] != "success"}
            if file["status"] != "failed":
                row["row_count"] = file["row_count"]
        expected += select_columns(
            [row], "file_name", "id", "retried", "status", "row_count", "has_error"
        )
    assert_same_rows(snapshot.run(bulletins.retry_failed_bulletins), expected)
