"""Validation of price service responses, and the revision history of their prices.

These functions operate on the output of `flatten_responses`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr

from pricewright.functions.limits import limit_violation_reason
from pricewright.functions.numbers import to_money
from pricewright.operators.keyed import join_lookup
from pricewright.operators.price_merge import HAS_KEY
from pricewright.operators.series import (
    Series,
    checkpoint_range_partitions,
    next_row,
    apply_series_functions,
    position,
    previous_row,
)
from pricewright.schemas import CITY_PRICE_KEY
from pricewright.session import checkpoint


def validate_responses(records_df: DataFrame) -> DataFrame:
    """Compute the ``record_count`` and validation ``status`` of each response.

    A response is accepted or rejected as a whole. Its status is the first that applies of
    malformed, empty, bad_value, unfit and repeated_key, or ok if none does.
    """
    response_cols = ("response_id", "fetched_at", "malformed")
    key_stats_df = records_df.groupBy(*response_cols, *CITY_PRICE_KEY).agg(
        count("record_idx").alias("records"),
        bool_or("unreadable").alias("unreadable"),
        bool_or(limit_violation_reason("average_price").isNotNull()).alias("unfit"),
    )
    status_expr = f"""CASE WHEN malformed THEN 'malformed'
                      WHEN sum(records) = 0 THEN 'empty'
                      WHEN bool_or(unreadable) THEN 'bad_value'
                      WHEN bool_or(unfit) THEN 'unfit'
                      WHEN bool_or(records > 1 AND {HAS_KEY}) THEN 'repeated_key'
                      ELSE 'ok' END"""
    return (
        key_stats_df.groupBy(*response_cols)
        .agg(
            expr(f"{status_expr} AS status"), expr("int(sum(records)) AS record_count")
        )
        .drop("malformed")
    )


def get_accepted_records(records_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    """Return the records of responses with status ok, in the schema `merge_prices` expects."""
    accepted_ids_df = statuses_df.filter("status = 'ok'").select("response_id")
    return join_lookup(
        records_df, accepted_ids_df, ["response_id"], "left_semi"
    ).select(
        *CITY_PRICE_KEY,
        "product_name",
        to_money(col("average_price")).alias("average_price"),
        col("fetched_at").alias("created_at"),
        "response_id",
        "record_idx",
    )


def build_revision_history(accepted_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's name and price, with numbered versions."""
    order_cols = ("created_at", "response_id")
    series = Series.by_range(CITY_PRICE_KEY, order_cols)
    partitioned_df = checkpoint_range_partitions(
        accepted_df.filter(HAS_KEY).drop("record_idx"), CITY_PRICE_KEY, order_cols
    )
    changes_df = (
        apply_series_functions(
            partitioned_df, series, before=previous_row("product_name", "average_price")
        )
        .filter("NOT before <=> struct(product_name, average_price)")
        .drop("before")
    )
    versions_df = apply_series_functions(
        checkpoint(changes_df),
        series,
        earlier=position(),
        successor=next_row("created_at"),
    )
    return versions_df.selectExpr(
        *CITY_PRICE_KEY,
        "int(earlier + 1) AS version",
        "product_name",
        "average_price",
        "response_id",
        "created_at AS valid_from",
        "successor.created_at AS valid_to",
    )
