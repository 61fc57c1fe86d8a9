"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    from_json,
    get,
    lit,
    size,
    to_json,
    when,
    xxhash64,
)

from pricewright.functions.evaluation import let

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json(text: Column, schema: str, sentinel_template: str) -> Column:
    """Parse ``text`` as exactly one JSON value of type ``schema``, or return null.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with a sentinel as the second element, and is valid only if the parser reaches that
    sentinel. The sentinel includes a hash of the text, so the input cannot spoof it.

    ``sentinel_template`` is compact JSON of type ``schema`` with a ``%d`` placeholder for the hash.
    """
    sentinel = format_string(sentinel_template, xxhash64(text))
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    parsed = from_json(wrapped, f"array<{schema}>", STRICT_JSON)

    def extract_if_valid(pair: Column) -> Column:
        is_valid = (size(pair) == 2) & (to_json(get(pair, 1)) == sentinel)
        return when(is_valid, get(pair, 0))

    return let(parsed, extract_if_valid)
