"""Read cell values from the first worksheet of a binary ``.xls`` workbook (Excel 97 to 2003).

Implements the subset of the public [MS-CFB] and [MS-XLS] specifications needed to read values.
Formatting is ignored, so dates are returned as serial numbers. As in a text export, only the
top-left cell of a merged range has a value.
"""

import struct
from bisect import bisect_left
from collections.abc import Iterator
from io import BytesIO
from itertools import accumulate

SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")

_SECTOR_SIZES = {9: 512, 12: 4096}
_SMALL_SECTOR_SIZE = 64
# Directory entry fields: name, name length in bytes, starting sector and stream size.
_DIRECTORY_ENTRY_FORMAT = "<64sH50xiI4x"

# Record types, named as in the specification.
_BOF = 0x809
_EOF = 0x0A
_CONTINUE = 0x3C
_FILE_PASS = 0x2F
_BOUND_SHEET = 0x85
_SST = 0xFC
_LABEL_SST = 0xFD
_LABEL = 0x204
_NUMBER = 0x203
_RK = 0x27E
_MUL_RK = 0xBD
_BOOL_ERR = 0x205
_FORMULA, _STRING = 0x06, 0x207

_BIFF8_VERSION = b"\x00\x06"
_MAX_COLUMNS = 256


def read_first_sheet(content: bytes | None) -> list[list[str | None]] | None:
    """Return the first sheet as rows of strings; None if corrupt, encrypted or pre-BIFF8."""
    if not content or not content.startswith(SIGNATURE):
        return None
    try:
        grid: list[list[str | None]] = [[]]
        for row, column, value in _iter_cells(_extract_workbook_stream(content)):
            if column >= _MAX_COLUMNS:
                return None
            grid += ([] for _ in range(row + 1 - len(grid)))
            grid[row] += [None] * (column + 1 - len(grid[row]))
            grid[row][column] = (
                value if isinstance(value, str) else repr(value).removesuffix(".0")
            )
        return grid
    except (struct.error, LookupError, ValueError):
        return None


def _extract_workbook_stream(content: bytes) -> bytes:
    """Extract the workbook stream from the compound file by following its sector chain."""
    sector_size = _SECTOR_SIZES[content[30]]
    directory_start, _, mini_cutoff, mini_fat_start, _, next_difat = struct.unpack_from(
        "<6i", content, 48
    )
    sectors = content[sector_size:]

    def unpack_sector(sector: int) -> list[int]:
        return _unpack_int32s(
            sectors[sector * sector_size : (sector + 1) * sector_size]
        )

    # File allocation table (FAT) sectors are listed in the header, then in the DIFAT chain.
    fat_sectors = _unpack_int32s(content[76:512])
    while next_difat >= 0 and len(fat_sectors) * sector_size < len(content):
        *difat_entries, next_difat = unpack_sector(next_difat)
        fat_sectors += difat_entries
    fat = [
        entry
        for sector in fat_sectors
        if sector >= 0
        for entry in unpack_sector(sector)
    ]

    streams = {}
    for name, name_length, *extent in struct.iter_unpack(
        _DIRECTORY_ENTRY_FORMAT,
        _read_sector_chain(sectors, sector_size, fat, directory_start),
    ):
        streams.setdefault(name[: name_length - 2].decode("utf-16-le").lower(), extent)
    start, length = streams["workbook"]
    if length < mini_cutoff:
        # Short streams are stored in the root entry's mini stream, indexed by the mini FAT.
        mini_stream = _read_sector_chain(
            sectors, sector_size, fat, next(iter(streams.values()))[0]
        )
        fat = _unpack_int32s(
            _read_sector_chain(sectors, sector_size, fat, mini_fat_start)
        )
        sectors, sector_size = mini_stream, _SMALL_SECTOR_SIZE
    return _read_sector_chain(sectors, sector_size, fat, start)[:length]


def _unpack_int32s(data: bytes) -> list[int]:
    return [number for (number,) in struct.iter_unpack("<i", data)]


def _read_sector_chain(
    sectors: bytes, sector_size: int, fat: list[int], sector: int
) -> bytes:
    """Concatenate the sector chain starting at ``sector``, stopping if a cycle is detected."""
    chunks = {}
    while sector >= 0 and sector not in chunks:
        chunks[sector] = sectors[sector * sector_size : (sector + 1) * sector_size]
        sector = fat[sector]
    return b"".join(chunks.values())


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the records of the substream at ``offset``, each with its CONTINUE payloads."""
    depth = 0
    while True:
        record_type = struct.unpack_from("<H", stream, offset)[0]
        payloads = []
        while not payloads or stream[offset : offset + 2] == struct.pack(
            "<H", _CONTINUE
        ):
            end = offset + 4 + struct.unpack_from("<H", stream, offset + 2)[0]
            payloads.append(stream[offset + 4 : end])
            offset = end
        if record_type == _FILE_PASS or (
            not depth and (record_type, payloads[0][:2]) != (_BOF, _BIFF8_VERSION)
        ):
            raise ValueError("The workbook is locked or of an older version.")
        depth += (record_type == _BOF) - (record_type == _EOF)
        if not depth:
            return
        # Skip nested substreams, which hold embedded charts.
        if depth == 1:
            yield record_type, payloads


def _iter_cells(stream: bytes) -> Iterator[tuple[int, int, str | float | bool]]:
    shared_strings, sheet_offsets = [], []
    for record_type, (data, *continuations) in _iter_records(stream, 0):
        if record_type == _SST:
            shared_strings = _read_strings(
                [data[8:], *continuations], count=struct.unpack_from("<I", data, 4)[0]
            )
        elif record_type == _BOUND_SHEET and data[5] == 0:
            sheet_offsets.append(struct.unpack_from("<I", data)[0])
    formula_position = ()
    for record_type, (data, *continuations) in _iter_records(stream, sheet_offsets[0]):
        position = struct.unpack_from("<HH", data) if len(data) >= 4 else ()
        if record_type == _LABEL_SST:
            yield *position, shared_strings[struct.unpack_from("<I", data, 6)[0]]
        elif record_type == _LABEL:
            yield *position, _read_strings([data[6:], *continuations])[0]
        elif record_type in (_RK, _MUL_RK):
            for offset in range((len(data) - 4) // 6):
                yield position[0], position[1] + offset, _decode_rk_number(
                    data, 6 + 6 * offset
                )
        elif record_type == _NUMBER or (
            record_type == _FORMULA and data[12:14] != b"\xff\xff"
        ):
            yield *position, struct.unpack_from("<d", data, 6)[0]
        elif record_type == _BOOL_ERR and not data[7]:
            yield *position, bool(data[6])
        elif record_type == _FORMULA and data[6] == 1:
            yield *position, bool(data[8])
        elif record_type == _FORMULA:
            formula_position = position
        elif record_type == _STRING:
            yield *formula_position, _read_strings([data, *continuations])[0]


def _decode_rk_number(data: bytes, offset: int) -> float:
    """Decode a four-byte RK number: an integer or truncated double, optionally divided by 100."""
    (bits,) = struct.unpack_from("<i", data, offset)
    number = (
        bits >> 2
        if bits & 2
        else struct.unpack("<d", struct.pack("<ii", 0, bits & ~3))[0]
    )
    return number / (100 if bits & 1 else 1)


def _read_strings(payloads: list[bytes], count: int = 1) -> list[str]:
    """Read ``count`` strings. A string split across payloads has a new width flag at each split."""
    buffer, strings = BytesIO(b"".join(payloads)), []
    end_offsets = list(accumulate(map(len, payloads)))
    for _ in range(count):
        length, flags = struct.unpack("<HB", buffer.read(3))
        formatting_size = 4 * struct.unpack("<H", buffer.read(2))[0] if flags & 8 else 0
        formatting_size += struct.unpack("<I", buffer.read(4))[0] if flags & 4 else 0
        utf16_bytes = b""
        while True:
            width = 1 + (flags & 1)
            remaining = (
                end_offsets[bisect_left(end_offsets, buffer.tell())] - buffer.tell()
            )
            chunk = buffer.read(
                min(remaining, (length - len(utf16_bytes) // 2) * width)
            )
            utf16_bytes += (
                chunk if width == 2 else chunk.decode("latin-1").encode("utf-16-le")
            )
            if len(utf16_bytes) >= 2 * length:
                break
            flags = buffer.read(1)[0]
        strings.append(utf16_bytes.decode("utf-16-le", "replace"))
        buffer.read(formatting_size)
    return strings
