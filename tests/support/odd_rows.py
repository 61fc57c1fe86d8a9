"""Synthetic edge-case input rows, many containing deliberately malformed text."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricewright.schemas import INPUT_SCHEMAS

NOON = datetime(2025, 7, 4, 12, tzinfo=UTC)
DAY = date(2025, 7, 4)
HOUR = timedelta(hours=1)
FIRST_ID = 10**12
TITLE = "Boletín diario de precios mayoristas"
MILLIS_2020 = 1_577_836_800_000


def make_bar_rows(
    symbol: str, closes: list, start: datetime = NOON, step: timedelta = HOUR
) -> list:
    times = (start + index * step for index in range(len(closes)))
    return [
        (symbol, ts, 1.0, 2.0, 0.5, close, 9.0, ts + step)
        for ts, close in zip(times, closes)
    ]


def make_kline(
    open_time: object = MILLIS_2020, close: object = "2.5", **overrides: object
) -> list:
    fields = [
        open_time,
        "1.0",
        "3",
        0.5,
        close,
        "7.25",
        MILLIS_2020,
        "9.5",
        4,
        "1",
        "2",
        "0",
    ]
    return [overrides.get(f"at_{index}", field) for index, field in enumerate(fields)]


def make_request_bars(count: int) -> list[dict]:
    return [
        {"open_time": MILLIS_2020 + index, "open": 1, "high": 2.5, "low": "0.5"}
        | {"close": 10 + index * 7 % 5, "volume": " 1e2 "}
        for index in range(count)
    ]


def record(
    code="1", name="Papa", city="Cali", when="2025-07-04T22:00:00-05:00", price="10"
) -> str:
    return (
        f"<return><codProducto>{code}</codProducto><producto>{name}</producto><ciudad>{city}"
        f"</ciudad><fechaCaptura>{when}</fechaCaptura><precioPromedio>{price}</precioPromedio>"
        "</return>"
    )


def make_envelope(*records: str) -> str:
    return f'<s:Envelope xmlns:s="urn:test"><s:Body>{"".join(records)}</s:Body></s:Envelope>'


def make_sheet(
    *body: str, title=TITLE, dated="4 de julio de 2025", labels="Precio $/Kg|Cali|"
) -> bytes:
    return "\n".join([title, dated, labels, *body]).replace("|", "\t").encode()


def _bar_edge_cases() -> list[tuple]:
    start = datetime(2025, 6, 26, 10, tzinfo=UTC)
    closes = [100.0 + index // 2 + index % 2 * 2 for index in range(60)]
    rows = make_bar_rows("", closes, start) + make_bar_rows(
        ' a,"b"\n', closes[:31], start
    )
    rows += make_bar_rows("SPIKE", [*closes[:5], 1e15, *closes, *[7.0] * 130], start)
    rows += make_bar_rows(
        "HOLES", [*closes[:33], None, math.nan, math.inf, *closes[:9]], start
    )
    rows += make_bar_rows("OLD", closes, datetime(1969, 12, 31, tzinfo=UTC))
    # Corrections: one exactly a day late, one a microsecond past that, and one deleting its bar.
    day = 24 * HOUR
    microsecond = timedelta(microseconds=1)
    rows += [
        ("", start + 31 * HOUR, 1.0, 0.1, 0.5, 90.0, -1.0, start + 31 * HOUR + day)
    ]
    rows += [
        (
            "",
            start + 32 * HOUR,
            None,
            2.0,
            0.5,
            80.0,
            9.0,
            start + 32 * HOUR + day + microsecond,
        )
    ]
    return [*rows, ("HOLES", start, 1.0, 2.0, 0.5, None, 9.0, NOON)]


def _kline_page_edge_cases() -> list[tuple]:
    valid = json.dumps([make_kline()])
    max_millis = 253_402_300_799_999
    times = [
        MILLIS_2020 - 1,
        "1577836800001",
        1577836800002.0,
        -1,
        max_millis,
        max_millis + 1,
    ]
    closes = [
        "NaN",
        "1d",
        "",
        "1e999",
        " +.5 ",
        "5.",
        "1\n",
        "0x1p3",
        "٣",
        None,
        True,
        [1],
        1e-7,
    ]
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "[]",
            "[[]]",
            "{}",
            "[null]",
            '["[1]"]',
            "[[NaN]]",
            "[[1,]]",
        ),
        *(
            valid + " x",
            valid + valid,
            f"{valid},{valid}",
            valid + "]",
            valid[:-1],
            f" {valid}\n",
        ),
        valid.replace('"', "'"),
        json.dumps([make_kline(), 5]),
        json.dumps(
            [make_kline(), make_kline(close=9), make_kline()[:11], [*make_kline(), 0]]
        ),
        json.dumps([make_kline(time) for time in [*times, 2**64]]),
        json.dumps(
            [make_kline(MILLIS_2020 + 10 + n, close) for n, close in enumerate(closes)]
        ),
        json.dumps(
            [make_kline(MILLIS_2020 + 5, at_6="x", at_7=None, at_8=1.5, at_11=7)]
        ),
    ]
    rows = [(FIRST_ID + n, "ODD", NOON, payload) for n, payload in enumerate(payloads)]
    symbols = ["", " pad ", 'a,"b"\\', "two\nlines", "cr\r\nlf", "null", "#hash"]
    return rows + [(-1 - n, symbol, NOON, valid) for n, symbol in enumerate(symbols)]


def _score_request_edge_cases() -> list[tuple]:
    bars = make_request_bars(31)
    valid, first = json.dumps({"data": bars}), bars[0]
    edge_case_bars = [
        5,
        None,
        [first],
        json.dumps(first),
        {},
        first | {"open_time": 1577836800000.0},
    ]
    edge_case_bars += [
        first | {"close": True},
        first | {"low": {"a": 1}},
        first | {"open_time": -1},
    ]
    edge_case_bars += [
        first | {"Close": None},
        {name.upper(): value for name, value in first.items()},
    ]
    bodies = [
        *(
            None,
            "",
            "null",
            "{}",
            "[]",
            '{"data": null}',
            '{"data": {}}',
            '{"data": []}',
        ),
        *('{"data": "[]"}', '{"data": ""}', '{"data": [1]}', '{"data": [], "x": NaN}'),
        *(
            valid,
            valid + "x",
            valid + valid,
            f"[{valid}]",
            valid[:-1],
            valid[:-2],
            valid.upper(),
        ),
        valid.replace('"close":', '"close": null, "close":'),
        json.dumps({"end": {"a": [1]}, "data": bars[::-1], "Data": 1}),
        json.dumps({"data": bars[:30]}),
        *(json.dumps({"data": [*bars[:3], bar, *bars]}) for bar in edge_case_bars),
    ]
    symbols = [None, "", "TIES"]
    rows = [
        (FIRST_ID + n, symbols[n % 3], NOON + n % 2 * 12 * HOUR, b)
        for n, b in enumerate(bodies)
    ]
    return rows + rows


def _price_response_edge_cases() -> list[tuple]:
    envelopes = [
        *(
            None,
            "",
            "text",
            make_envelope(record()) + "x",
            make_envelope(record())[:-3],
            make_envelope(),
        ),
        make_envelope(f"<!-- {record()} -->", "<s:return/>"),
        make_envelope(
            record(2, " Ñame &amp; <![CDATA[<b>]]> ", "Cali ", price="1.005"),
            "<return/>",
        ),
        f'<a xmlns="urn:x"><b><c>{record(3, price="-0.125")}</c></b>{record(4, price="")}</a>',
        record(5, "😀" * 255, price="99999999.994"),
        make_envelope(
            record(code=""), record(code=""), record(when=""), record(city="")
        ),
        *(
            make_envelope(record(6, price=price))
            for price in ("1", "1.001", "2", "", "", "1")
        ),
        make_envelope(record(7), record(7, when="2025-07-04")),
        make_envelope(record(8, price="99999999.995")),
        make_envelope(record(8, city="x" * 256)),
        *(
            make_envelope(record(8, when=w))
            for w in ("2025-02-30", "2025-7-4", "0000-01-01", " 2025-07-04")
        ),
        *(make_envelope(record(code)) for code in ("1.0", " ", "9" * 20, " +9 ")),
    ]
    return [(FIRST_ID + n, NOON, text) for n, text in enumerate(envelopes)]


def _staged_price_edge_cases() -> list[tuple]:
    prices = [
        1.005,
        2.675,
        -0.125,
        math.nan,
        math.inf,
        99999999.994,
        99999999.995,
        1e-9,
        None,
    ]
    rows = [(900 + n, "Papa", "Cali", DAY, price) for n, price in enumerate(prices)]
    rows += [(900, "Papa", "Cali", DAY, 1e300), (1, None, "Cali", DAY, None)]
    rows += [
        (1, "", city, DAY, 5.0)
        for city in ("Cali ", "cali", "", None, None, "a\"'\n\\")
    ]
    rows += [(2**63 - 1, "😀" * 255, "Cali", date(1900, 1, 1), 0.1 + 0.2)]
    return [(FIRST_ID + n, *row) for n, row in enumerate(rows)]


def _city_price_edge_cases() -> list[tuple]:
    rows = [
        (1, "Papa", "Cali", DAY, Decimal(price), NOON + 99 * HOUR) for price in (3, 4)
    ]
    rows += [
        (1, "Papa", "", DAY, None, NOON),
        *[(None, None, None, None, None, NOON)] * 3,
    ]
    return [(FIRST_ID + n, *row) for n, row in enumerate(rows)]


def _landing_file_edge_cases() -> list[tuple]:
    dates = [
        "2 DE julio DE 2025",
        "2 de setiembre de 2025",
        "31 de febrero de 2025",
        "",
        "NA",
    ]
    dates += [
        "1 de año de 2025, 2 de mayo de 2025",
        "112 de JULIO de 20251",
        "1 de mayo de 0000",
    ]
    files = {
        "_under.xls": make_sheet(
            "Papa *|1500|0.05", "Ajo|1e8|0", "***|7", "|1|1", "Mora|n.d.|0", "Mora|1"
        ),
        ".dot.xls": make_sheet(
            "Yuca|99999999.995", "x" * 256 + "|1", "Lulo||0.1", "Lulo|1.005|0.2"
        ),
        "it's [1]: 100%*?.xls": make_sheet(
            "Yuca|5", "Papa|1501", "Lulo|1.01|9", "Lulo *|3"
        ),
        "😀.xls": make_sheet("Uva|1", "Papa|1e9"),
        "￮.xls": make_sheet("Uva|2").replace(b"\n", b"\r\n") + b"\r\n",
        "wide.xls": make_sheet("Pera|1|2|3|4", "Kiwi", dated="5 de julio de 2025"),
        "shifted.xls": make_sheet(
            "0|1|Pera|2|3|4|5", labels="|Cali.1|Precio $/Kg||Cali|Buga|Cali"
        ),
        "side.xls": make_sheet(
            "Higo|1|2|3|4", title=f"{TITLE}||Otro|{TITLE}", labels="Precio $/Kg|A||A|B"
        ),
        "stuck.xls": make_sheet("Coco|1", "Lima|2", "Haba|1e8"),
        "stuck and broken.xls": b"\xff",
        "mended.xls": make_sheet("Soya|1", "Lima|3"),
        "still broken.xls": make_sheet("Soya|x"),
        "empty.xls": b"",
        "null.xls": None,
        "blank.xls": b"\n",
        "surrogate.xls": make_sheet("Papa|1") + b"\xed\xa0\x80",
        "bom.xls": b"\xef\xbb\xbf" + make_sheet("Papa|1"),
        "title only.xls": TITLE.encode(),
        "no body.xls": make_sheet(),
        "no cities.xls": make_sheet("Papa", labels="Precio $/Kg"),
        "deep/er/file.xls": make_sheet("Papa|1"),
        "packed.gz": b"not really packed",
    }
    files |= {
        f"date {n}.xls": make_sheet("Papa|1", dated=text)
        for n, text in enumerate(dates)
    }
    return [
        (name, NOON - n // 2 * HOUR, data)
        for n, (name, data) in enumerate(files.items())
    ]


def _wholesale_price_edge_cases() -> list[tuple]:
    daily_prices = [
        (DAY - timedelta(1), 0, 0.0),
        (DAY, 1, math.nan),
        (DAY + timedelta(3), 2, 1.0),
    ]
    return [
        (FIRST_ID + n, "Coco", "Cali", day, Decimal(price), variation, "stuck.xls")
        for n, (day, price, variation) in enumerate(daily_prices)
    ] + [
        (
            FIRST_ID + 9,
            "Pera",
            "Buga",
            DAY - timedelta(99),
            Decimal(1),
            None,
            "wide.xls",
        )
    ]


def _file_ledger_edge_cases() -> list[tuple]:
    entries = [("stuck.xls", "processing"), ("stuck and broken.xls", "processing")]
    entries += [
        ("mended.xls", "failed"),
        ("still broken.xls", "failed"),
        ("gone.xls", "failed"),
    ]
    return [
        (FIRST_ID + n, *entry, NOON, NOON, 7, "old") for n, entry in enumerate(entries)
    ]


def _wine_sample_edge_cases() -> list[tuple]:
    baseline = [13.0, 2.4, 1.9, 18.4, 106.0, 2.0, 1.7, 0.4, 2.1, 4.9, 1.0, 3.4, 926.0]
    overrides = [
        (0, 10.0),
        (4, 200.0),
        (0, math.nan),
        (12, math.inf),
        (0, math.inf),
        (5, None),
    ]
    return [
        (
            FIRST_ID + n,
            FIRST_ID + n,
            *baseline[:index],
            value,
            *baseline[index + 1 :],
            1,
        )
        for n, (index, value) in enumerate(overrides)
    ]


def _model_run_edge_cases() -> list[tuple]:
    end_times = [NOON + HOUR, NOON, NOON, None, NOON - HOUR]
    return [
        (
            f"tie{n}",
            "trend_TIES",
            None,
            "ties",
            "FINISHED",
            NOON - 9 * HOUR,
            end_time,
            None,
        )
        for n, end_time in enumerate(end_times)
    ] + [("nameless", "", None, None, "FAILED", NOON - HOUR, NOON - HOUR, None)]


def _run_entry_edge_cases() -> list[tuple]:
    runs = ["tie0", "tie1", "tie2", "tie3", "tie4", "nameless", "unknown"]
    rows = [(run, "tag", "model_type", "production_candidate") for run in runs]
    for name in ("accuracy", "final_accuracy"):
        values = ["0", "-0.0", " .5", "5e-1", "NaN", "1d", "1"]
        rows += [(run, "metric", name, value) for run, value in zip(runs, values)]
    rows += [
        ("tie2", "param", "max_depth", "3.0"),
        ("tie2", "param", "n_estimators", "9" * 10),
    ]
    rows += [("tie4", "tag", "model_type", None), ("tie4", "artifact", "model", "x")]
    return [(FIRST_ID + n, *row, NOON) for n, row in enumerate(rows)]


EDGE_CASE_BUILDERS = {
    "bars": _bar_edge_cases,
    "kline_pages": _kline_page_edge_cases,
    "score_requests": _score_request_edge_cases,
    "price_responses": _price_response_edge_cases,
    "staged_prices": _staged_price_edge_cases,
    "city_prices": _city_price_edge_cases,
    "landing_files": _landing_file_edge_cases,
    "landing_workbooks": _landing_file_edge_cases,
    "wholesale_prices": _wholesale_price_edge_cases,
    "file_ledger": _file_ledger_edge_cases,
    "wine_samples": _wine_sample_edge_cases,
    "model_runs": _model_run_edge_cases,
    "run_entries": _run_entry_edge_cases,
}


def write_edge_case_snapshot(source: Path, target: Path) -> None:
    """Copy the input tables, appending the edge-case rows and randomizing row order."""
    for name in INPUT_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        edge_cases = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_BUILDERS[name]()
        ]
        rows = table.to_pylist() + edge_cases
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
