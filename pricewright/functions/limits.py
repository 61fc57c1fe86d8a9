"""Length and range constraints for the price tables."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from pricewright.functions.numbers import overflows_money

MAX_NAME_LENGTH = 255


def limit_violation_reason(price_col: str) -> Column:
    """Return a reason code if ``product_name``, ``city_name`` or price exceeds its limit, else null."""
    too_long = expr(
        f"greatest(length(product_name), length(city_name)) > {MAX_NAME_LENGTH}"
    )
    return when(too_long, "text_too_long").when(
        overflows_money(col(price_col)), "price_overflow"
    )
