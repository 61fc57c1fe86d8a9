"""Unpivot wide wholesale bulletins into long-format price rows.

A bulletin starts with three header rows of merged cells: the title, the date, and the column
labels. Each row below them is a product, with a price and a variation for every city::

    Boletín diario de precios mayoristas
    Viernes 4 de julio de 2025
    Precio $/Kg | Bogotá      | Cali
    Papa *      | 1500 | 0.05 | 1400 | 0.01

Headers are resolved before a sheet is exploded, so all files are reshaped in one pass. The only
shuffle is the aggregation that selects each product's first values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pricewright.functions.dates import spanish_date
from pricewright.functions.evaluation import let, with_columns_no_pushdown
from pricewright.functions.numbers import parse_number
from pricewright.schemas import WHOLESALE_KEY
from pricewright.sources.sheets import UNDECODABLE

HEADER_LINES = 3

# The variation is the second column under a city's label, so it gets this duplicate suffix.
VARIATION_SUFFIX = ".1"

# Reasons a sheet can fail to load, in validation order.
FAILURE_MESSAGES = {
    UNDECODABLE: "The file is not a readable sheet.",
    "wrong_title": "The sheet does not have the bulletin's title.",
    "no_product_header": "The sheet has no product column.",
    "no_date": "The sheet has no valid report date.",
    "no_prices": "The sheet has no numeric price.",
}


@dataclass(frozen=True)
class Layout:
    """The header strings that identify a bulletin and its product column."""

    title: str = "Boletín diario de precios mayoristas"
    product_header: str = "Precio $/Kg"


DEFAULT_LAYOUT = Layout()

_FILE_COLUMNS = ("source_file", "arrival", "fault", "report_date")


def melt(sheets_df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row per product row and city column, with the raw ``value``, even if blank."""
    return (
        _unpivot_sheets(_resolve_headers(sheets_df, layout))
        .filter("product_name IS NOT NULL AND col_idx IS NOT NULL")
        .select(
            "source_file",
            "row_idx",
            "col_idx",
            "product_name",
            "city_name",
            "metric",
            "value",
        )
    )


def extract_first_values(
    sheets_df: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return ``price`` and ``variation`` per file, product and city, including nulls.

    Each value is the first non-blank cell by column and then row, or null if it is not numeric.
    Every file yields at least one row, so both `filter_valid_prices` and `verdicts` can use this.
    """
    cells_df = _unpivot_sheets(_resolve_headers(sheets_df, layout)).withColumns(
        {
            "number": parse_number(col("value")),
            "place": expr(
                "if(value IS NULL, NULL, shiftleft(bigint(col_idx), 32) + row_idx)"
            ),
        }
    )
    return cells_df.groupBy(*_FILE_COLUMNS, "product_name", "city_name").agg(
        *(
            expr(f"min_by(number, if(metric = '{metric}', place, NULL)) AS {metric}")
            for metric in ("price", "variation")
        )
    )


def filter_valid_prices(values_df: DataFrame) -> DataFrame:
    """Keep the rows from `extract_first_values` that have a date and a numeric price."""
    valid_df = values_df.filter("fault IS NULL AND price IS NOT NULL")
    return valid_df.select(
        "source_file", *WHOLESALE_KEY, "price", "variation", "arrival"
    )


def verdicts(values_df: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each file in the output of `extract_first_values`.

    The verdict is a read error, a `FAILURE_MESSAGES` key or ``ok``.
    """
    return (
        values_df.groupBy(*_FILE_COLUMNS)
        .agg(expr("count(price) FILTER (WHERE fault IS NULL) AS priced_rows"))
        .selectExpr(
            "source_file AS file_name",
            "coalesce(fault, if(priced_rows = 0, 'no_prices', 'ok')) AS verdict",
            "report_date",
            "priced_rows",
        )
    )


def _resolve_headers(sheets_df: DataFrame, layout: Layout) -> DataFrame:
    """Add each sheet's ``columns``, ``product_idx``, ``report_date`` and header ``fault``."""
    metadata_df = sheets_df.selectExpr(
        "*",
        "array_max(transform(grid, line -> size(line))) AS width",
        "get(get(grid, 0), 0) AS title",
        "get(get(grid, 1), 0) AS date_text",
    )
    header_rows = {
        name: _forward_fill(expr(f"get(grid, {row_idx})"), col("width"))
        for row_idx, name in enumerate(("titles", "dates", "labels"))
    }
    headers_df = with_columns_no_pushdown(metadata_df, header_rows)

    # Exclude side tables under a different title or date; they are not part of the bulletin.
    labelled_cols = expr(
        """filter(
             transform(labels, (label, col_idx) -> struct(label, col_idx)),
             c -> c.label IS NOT NULL
               AND get(titles, c.col_idx) <=> title AND get(dates, c.col_idx) <=> date_text)"""
    )
    product_cols = F.filter(
        "columns", lambda column: column["label"] == layout.product_header
    )
    has_title = col("title").eqNullSafe(layout.title)
    failure_reason = (
        when(isnull("grid"), coalesce("read_error", lit(UNDECODABLE)))
        .when(~has_title, "wrong_title")
        .when(isnull("product_idx"), "no_product_header")
        .when(isnull("report_date"), "no_date")
    )
    return (
        with_columns_no_pushdown(
            headers_df, {"columns": _suffix_duplicate_labels(labelled_cols)}
        )
        .withColumn("product_idx", when(has_title, get(product_cols, 0)["col_idx"]))
        .withColumn("report_date", spanish_date(col("date_text")))
        .withColumn("fault", failure_reason)
    )


def _unpivot_sheets(sheets_df: DataFrame) -> DataFrame:
    """Unpivot sheets with resolved headers. An empty sheet or row yields one row of nulls."""
    rows_df = sheets_df.selectExpr(
        *_FILE_COLUMNS,
        "product_idx",
        "filter(columns, c -> c.col_idx != product_idx) AS columns",
        f"if(product_idx IS NULL, NULL, slice(grid, {HEADER_LINES + 1}, size(grid))) AS body",
    ).selectExpr("* EXCEPT (body)", "posexplode_outer(body) AS (body_idx, line)")
    is_variation = f"endswith(label, '{VARIATION_SUFFIX}')"
    city = f"left(label, length(label) - {len(VARIATION_SUFFIX)})"
    return (
        rows_df.selectExpr(
            "*", "trim(TRAILING ' *' FROM get(line, product_idx)) AS product_name"
        )
        .selectExpr("*", "inline_outer(if(product_name IS NULL, NULL, columns))")
        .selectExpr(
            *_FILE_COLUMNS,
            f"body_idx + {HEADER_LINES} AS row_idx",
            "col_idx",
            "product_name",
            f"if({is_variation}, {city}, label) AS city_name",
            f"if({is_variation}, 'variation', 'price') AS metric",
            "get(line, col_idx) AS value",
        )
    )


def _forward_fill(items: Column, width: Column) -> Column:
    """Pad an array to ``width`` and forward-fill nulls with the previous non-null value."""

    def expand_runs(run_starts: Column) -> Column:
        def expand_run(start: Column, run_idx: Column) -> Column:
            end = coalesce(get(run_starts, run_idx + 1), width)
            return array_repeat(get(items, start), end - start)

        return flatten(transform(run_starts, expand_run))

    run_starts = transform(
        items, lambda item, index: when(item.isNotNull() | (index == 0), index)
    )
    return let(array_compact(run_starts), expand_runs)


def _suffix_duplicate_labels(columns: Column) -> Column:
    """Rename duplicates of a label X to X.1, X.2 and so on, from left to right."""

    def rename_duplicates(sorted_cols: Column) -> Column:
        def mark_first_occurrence(column: Column, index: Column) -> Column:
            return when(
                ~column["label"].eqNullSafe(get(sorted_cols, index - 1)["label"]), index
            )

        def add_suffix(first_index: Column, index: Column) -> Column:
            column = get(sorted_cols, index)
            suffix = when(index > first_index, index - first_index)
            label = concat_ws(".", column["label"], suffix.cast("string"))
            return struct(label.alias("label"), column["col_idx"].alias("col_idx"))

        first_indices = _forward_fill(
            transform(sorted_cols, mark_first_occurrence), size(sorted_cols)
        )
        return transform(first_indices, add_suffix)

    return let(sort_array(columns), rename_duplicates)
