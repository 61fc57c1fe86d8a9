"""Tests for binary XLS decoding, using synthetic workbooks built from raw bytes."""

import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.operators import bulletins
from pricewright.queries.bulletins import decode_xls_workbooks
from pricewright.sources import xls
from pricewright.sources.sheets import (
    BLANK_CELLS,
    decode_sheets,
    decode_workbook_or_export,
)
from tests.support.odd_rows import DAY, NOON, TITLE, make_sheet
from tests.support.snapshot import create_df


def record(record_type: int, data: bytes = b"") -> bytes:
    return struct.pack("<HH", record_type, len(data)) + data


def build_cell_record(record_type: int, row: int, column: int, data: bytes) -> bytes:
    return record(record_type, struct.pack("<3H", row, column, 0) + data)


def text(value: str) -> bytes:
    return struct.pack("<HB", len(value), 0) + value.encode("latin-1")


def build_substream(*records: bytes, version: int = 0x600) -> bytes:
    return (
        record(0x809, struct.pack("<H14x", version)) + b"".join(records) + record(0x0A)
    )


def build_workbook(global_records: bytes, first_sheet: bytes) -> bytes:
    """Build a compound file whose workbook stream fits in mini sectors, stored in reverse order."""

    def build_globals(sheet_offset: int) -> bytes:
        chart = struct.pack("<IBB", 0, 0, 2)
        worksheet = struct.pack("<IBB", sheet_offset, 0, 0)
        return build_substream(
            record(0x85, chart), record(0x85, worksheet), global_records
        )

    def build_fat_sector(*values: int) -> bytes:
        return struct.pack(f"<{len(values)}i", *values).ljust(512, b"\xff")

    def build_dir_entry(name: str, start_sector: int, size: int) -> bytes:
        return struct.pack(
            "<64sH50xiQ",
            name.encode("utf-16-le"),
            2 * len(name) + 2,
            start_sector,
            size,
        )

    stream = build_globals(len(build_globals(0))) + first_sheet
    mini_stream = b"".join(
        stream[offset : offset + 64].ljust(64) for offset in range(960, -1, -64)
    )
    header = struct.pack("<8s22xH16x8i", xls.SIGNATURE, 9, 1, 0, 4096, 2, 1, -2, 0, 0)
    directory = build_dir_entry("Root Entry", 3, 1024) + build_dir_entry(
        "Workbook", 15, len(stream)
    )
    fat = build_fat_sector(-3, -2, -2, 4, -2)
    mini_fat = build_fat_sector(-2, *range(15))
    sectors = [fat, directory.ljust(512, b"\0"), mini_fat, mini_stream]
    return header.ljust(512, b"\xff") + b"".join(sectors)


# Two shared strings. The first has a rich-text run; the second ends in a UTF-16 CONTINUE record.
SHARED_STRING_RECORDS = record(
    0xFC,
    struct.pack("<IIHBH4s4x", 2, 2, 4, 8, 1, b"Papa")
    + struct.pack("<HB", 4, 0)
    + b"\xd1a",
) + record(0x3C, b"\x01" + "m€".encode("utf-16-le"))

BULLETIN_WORKBOOK = build_workbook(
    SHARED_STRING_RECORDS,
    build_substream(
        build_cell_record(0x204, 0, 0, text(TITLE)),
        build_cell_record(0x06, 1, 0, b"\0\0\0\0\0\0\xff\xff")
        + record(0x207, text("4 de julio de 2025")),
        build_cell_record(0x204, 2, 0, text("Precio $/Kg"))
        + build_cell_record(0x204, 2, 1, text("Cali")),
        build_cell_record(0xFD, 3, 0, struct.pack("<I", 0)),
        build_cell_record(
            0xBD, 3, 1, struct.pack("<iHiH", 1500 << 2 | 2, 0, -5 << 2 | 3, 2)
        ),
        build_cell_record(0xFD, 5, 0, struct.pack("<I", 1)),
        build_cell_record(0x06, 5, 1, struct.pack("<d", 3200.456)),
        build_cell_record(0x27E, 5, 2, struct.pack("<d", 0.25)[4:]),
        build_cell_record(0x205, 6, 1, b"\x01\x00")
        + build_cell_record(0x205, 6, 2, b"\x2a\x01"),
        build_cell_record(0x203, 7, 1, struct.pack("<d", 1e20)),
        build_substream(build_cell_record(0x203, 0, 0, struct.pack("<d", 99))),
    ),
)


def test_decodes_all_cell_types():
    assert xls.read_first_sheet(BULLETIN_WORKBOOK) == [
        [TITLE],
        ["4 de julio de 2025"],
        ["Precio $/Kg", "Cali"],
        ["Papa", "1500", "-0.05"],
        [],
        ["Ñam€", "3200.456", "0.25"],
        [None, "True"],
        [None, "1e+20"],
    ]


def test_encrypted_legacy_and_truncated_workbooks_are_undecodable():
    encrypted = build_workbook(record(0x2F), build_substream())
    legacy = build_workbook(b"", build_substream(version=0x500))
    for content in (
        None,
        b"",
        b"text",
        xls.SIGNATURE,
        encrypted,
        legacy,
        BULLETIN_WORKBOOK[:-100],
    ):
        assert xls.read_first_sheet(content) is None


@settings(deadline=None, database=None, max_examples=500)
@given(st.dictionaries(st.integers(8, len(BULLETIN_WORKBOOK) - 1), st.integers(0, 255)))
def test_corrupt_workbook_never_raises(mutations):
    xls.read_first_sheet(
        bytes(
            mutations.get(offset, byte) for offset, byte in enumerate(BULLETIN_WORKBOOK)
        )
    )


def test_extracts_prices_from_mixed_workbooks_and_text_exports(spark):
    files = {
        "book.xls": BULLETIN_WORKBOOK,
        "export.xls": make_sheet("Ajo|9"),
        "cut.xls": BULLETIN_WORKBOOK[:600],
    }
    landing_df = create_df(
        spark, "landing_files", [(name, NOON, data) for name, data in files.items()]
    )
    sheets_df = decode_sheets(landing_df, decode_workbook_or_export)
    prices_df = bulletins.filter_valid_prices(bulletins.extract_first_values(sheets_df))
    assert sorted(map(tuple, prices_df.drop("arrival").collect())) == [
        ("book.xls", "Papa", "Cali", DAY, 1500, -0.05),
        ("book.xls", "Ñam€", "Cali", DAY, 3200.456, 0.25),
        ("export.xls", "Ajo", "Cali", DAY, 9, None),
    ]


def test_each_landing_workbook_yields_cells_or_error(snapshot):
    content_by_file = {
        file["file_name"]: file["content"] or b""
        for file in snapshot.table("landing_workbooks")
        if file["file_name"].endswith(".xls") and "/" not in file["file_name"]
    }
    cells = snapshot.run(decode_xls_workbooks)

    failed_files = {cell["source_file"] for cell in cells if cell["error"]}
    binary_files = {
        name
        for name, content in content_by_file.items()
        if content.startswith(xls.SIGNATURE)
    }
    files_with_title = {cell["source_file"] for cell in cells if cell["value"] == TITLE}
    assert failed_files >= content_by_file.keys() - binary_files and len(
        files_with_title
    ) > 0.85 * len(binary_files)
    assert not {cell["value"] for cell in cells} & set(BLANK_CELLS)
