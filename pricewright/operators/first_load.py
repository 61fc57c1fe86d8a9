"""First-write-wins loading of bulletin rows: the first price stored for a key is never updated.

The key is product, city and report date.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pricewright.functions.limits import limit_violation_reason
from pricewright.functions.numbers import to_money
from pricewright.operators.keyed import join_lookup
from pricewright.schemas import WHOLESALE_KEY


def compute_row_outcomes(candidates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute each row's load outcome in one batch, as if the files were loaded sequentially.

    Files are ordered by ``arrival``, a bigint, and then by name. Adds:

    * ``outcome``: inserted, skipped or rejected;
    * ``reason``: already_stored or earlier_file for a skipped row, and text_too_long or
      price_overflow for a rejected one, which does not block its key for later files;
    * ``rounded_price``, and the ``kept_price`` and ``kept_file`` stored for the key after the load.
    """
    validated_df = candidates_df.withColumns(
        {
            "rounded_price": to_money(col("price")),
            "unfit": limit_violation_reason("price"),
        }
    )
    combined_df = existing_df.selectExpr(
        *WHOLESALE_KEY, "false AS is_new", "0L AS arrival", "source_file", "price"
    ).union(
        validated_df.filter("unfit IS NULL").selectExpr(
            *WHOLESALE_KEY, "true", "arrival", "source_file", "rounded_price"
        )
    )
    first_writes_df = combined_df.groupBy(*WHOLESALE_KEY).agg(
        expr("min((is_new, arrival, source_file, price)) AS holder")
    )
    skip_reason_expr = """CASE WHEN holder IS NULL THEN NULL
                      WHEN NOT holder.is_new THEN 'already_stored'
                      WHEN (holder.arrival, holder.source_file) < (arrival, source_file)
                      THEN 'earlier_file' END"""
    return (
        join_lookup(validated_df, first_writes_df, WHOLESALE_KEY)
        .withColumn("skipped", expr(skip_reason_expr))
        .selectExpr(
            *candidates_df.columns,
            """CASE WHEN skipped IS NOT NULL THEN 'skipped'
                    WHEN unfit IS NOT NULL THEN 'rejected'
                    ELSE 'inserted' END AS outcome""",
            "coalesce(skipped, unfit) AS reason",
            "rounded_price",
            "holder.price AS kept_price",
            "holder.source_file AS kept_file",
        )
    )


def summarize_load(files_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Count the row outcomes of each ``source_file`` and report its first rejected row."""
    combined_df = files_df.select("source_file").unionByName(
        outcomes_df, allowMissingColumns=True
    )
    first_error_expr = (
        "min((product_name, city_name, reason)) FILTER (WHERE outcome = 'rejected')"
    )
    return (
        combined_df.groupBy("source_file")
        .agg(
            expr("count(outcome) AS candidate_rows"),
            expr("count_if(outcome = 'inserted') AS inserted_rows"),
            expr("count_if(outcome = 'skipped') AS skipped_rows"),
            expr("count_if(outcome = 'rejected') AS rejected_rows"),
            expr(f"{first_error_expr} AS error"),
        )
        .selectExpr(
            "* EXCEPT (error)",
            "error.reason AS first_error",
            "error.product_name AS first_error_product",
            "error.city_name AS first_error_city",
        )
    )


def find_ignored_corrections(outcomes_df: DataFrame) -> DataFrame:
    """Return the skipped rows whose price differs from the stored price."""
    return outcomes_df.filter(
        "outcome = 'skipped' AND rounded_price != kept_price"
    ).selectExpr(
        "source_file",
        *WHOLESALE_KEY,
        "rounded_price AS offered_price",
        "kept_price",
        "kept_file",
    )
