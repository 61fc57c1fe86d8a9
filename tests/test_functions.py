"""Tests for numeric and date column expressions."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from pricewright.functions import dates, numbers
from tests.support.snapshot import create_df, collect_rows

CASES = {
    numbers.parse_number: (
        "string",
        {"1.500": 1.5, ".5": 0.5, " 1.2e3 ": 1200, "-7.": -7}
        | dict.fromkeys(["2,5", "1d", "NaN", "n.d.", "", ".", "1e999", "\t1", None]),
    ),
    numbers.parse_integer: (
        "string",
        {" +7 ": 7, str(-(2**63)): -(2**63)}
        | dict.fromkeys(["1.0", "1e3", str(2**63), "1L"]),
    ),
    numbers.to_money: (
        "double",
        {
            1.005: Decimal("1.01"),
            -0.125: Decimal("-0.13"),
            99999999.994: Decimal("99999999.99"),
        }
        | dict.fromkeys([99999999.995, math.nan, -math.inf]),
    ),
    numbers.overflows_money: (
        "double",
        {99999999.995: True, -math.inf: True, 1.0: False, math.nan: False, None: False},
    ),
    dates.from_epoch_millis: (
        "bigint",
        {1577836800000: datetime(2020, 1, 1, tzinfo=UTC), -1: None, 2**63 - 1: None},
    ),
    dates.utc_date: (
        "timestamp",
        {
            datetime(2025, 7, 4, tzinfo=UTC): date(2025, 7, 4),
            datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC): date(1969, 12, 31),
        },
    ),
    dates.written_date: (
        "string",
        {
            "2025-07-04T22:00:00-05:00": date(2025, 7, 4),
            "2025-02-29": None,
            "2025": None,
        },
    ),
    dates.spanish_date: (
        "string",
        {"Miércoles 2 de JULIO de 2025": date(2025, 7, 2), "31 de abril de 2025": None}
        | {"29 de febrero de 2024": date(2024, 2, 29)}
        | dict.fromkeys(["2 de julio del 2025", "2 de setiembre de 2025", None]),
    ),
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    data_type, cases = CASES[function]
    input_df = create_df(spark, f"given {data_type}", [(value,) for value in cases])
    results = collect_rows(input_df.select(function(col("given")).alias("result")))
    assert [row["result"] for row in results] == list(cases.values())
