"""Parse and validate prediction requests with a JSON body of the form ``{"data": [bar, ...]}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, regexp_replace, struct, transform

from pricewright.functions.dates import from_epoch_millis
from pricewright.functions.evaluation import with_columns_no_pushdown
from pricewright.functions.json_text import STRICT_JSON, parse_strict_json
from pricewright.functions.numbers import parse_integer, parse_number
from pricewright.schemas import BAR_VALUES

# Minimum number of bars required for a prediction.
MIN_BARS = 31

BAR_FIELDS = ("open_time", *BAR_VALUES)
STATUSES = ("ok", "malformed", "too_short", "bad_field")

# Parse fields as strings first, because callers may send quoted numbers.
_RAW_BAR_SCHEMA = ", ".join(f"{name} string" for name in BAR_FIELDS)
_REQUEST_SCHEMA = "struct<data: array<string>, end: string>"
_ESCAPED_QUOTE_OR_BACKSLASH = r'\\(?:["\\]|u0022)'


def parse_requests(requests_df: DataFrame, min_bars: int = MIN_BARS) -> DataFrame:
    """Replace ``body`` with typed ``bars``, in request order, and their validation result.

    ``status`` is malformed, too_short, bad_field or ok, whichever applies first. ``bar_count`` is
    null for a malformed body, and ``first_bad_idx`` is the index of the first element with a
    missing or unparseable field. Redelivered requests are not deduplicated.
    """
    bars = transform(_parse_raw_bars(col("body")), _cast_bar)
    has_null_field = " OR ".join(f"bar.{name} IS NULL" for name in BAR_FIELDS)
    return (
        with_columns_no_pushdown(requests_df, {"bars": bars})
        .drop("body")
        .selectExpr(
            "*",
            "array_size(bars) AS bar_count",
            f"int(array_position(transform(bars, bar -> {has_null_field}), true)) - 1 AS first_bad_idx",
        )
        .selectExpr(
            "* EXCEPT (first_bad_idx)",
            "nullif(first_bad_idx, -1) AS first_bad_idx",
            f"""CASE WHEN bars IS NULL THEN 'malformed'
                     WHEN bar_count < {min_bars} THEN 'too_short'
                     WHEN first_bad_idx >= 0 THEN 'bad_field'
                     ELSE 'ok' END AS status""",
        )
    )


def _parse_raw_bars(body: Column) -> Column:
    """Parse ``data`` into structs of string fields. Non-object elements yield null fields.

    Elements are parsed individually so that an invalid one does not affect the others. They are
    first extracted as strings, so escaped quotes are masked to prevent a JSON-encoded string from
    being accepted as a bar object.
    """
    masked = regexp_replace(body, _ESCAPED_QUOTE_OR_BACKSLASH, "_")
    elements = parse_strict_json(masked, _REQUEST_SCHEMA, '{"end":"%d"}')["data"]
    return transform(
        elements, lambda element: from_json(element, _RAW_BAR_SCHEMA, STRICT_JSON)
    )


def _cast_bar(bar: Column) -> Column:
    open_time = from_epoch_millis(parse_integer(bar["open_time"])).alias("open_time")
    return struct(
        open_time, *(parse_number(bar[name]).alias(name) for name in BAR_VALUES)
    )
