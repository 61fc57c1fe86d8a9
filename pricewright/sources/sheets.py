"""Decode spreadsheet bytes into a grid of string cells."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    is_valid_utf8,
    length,
    lit,
    split,
    substring,
    transform,
    udf,
    when,
)

from pricewright.sources import xls

# Decodes a binary column into a row-major ``array<array<string>>``, or null on failure.
SheetDecoder = Callable[[Column], Column]

# Missing-value markers used by spreadsheets. Matching cells are treated as blank.
BLANK_CELLS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")

UNDECODABLE = "undecodable"


def decode_text_export(content: Column) -> Column:
    """Decode a sheet exported as unquoted, tab-separated UTF-8 text."""
    text = content.cast("string")
    grid = transform(split(text, r"\r?\n"), lambda line: split(line, "\t"))
    return when((length(content) > 0) & is_valid_utf8(text), grid)


def decode_workbook(content: Column) -> Column:
    """Decode the first sheet of a binary ``.xls`` workbook.

    Arrow is disabled so that a worker buffers a hundred workbooks at a time rather than thousands.
    """
    return udf(xls.read_first_sheet, "array<array<string>>", useArrow=False)(content)


def decode_workbook_or_export(content: Column) -> Column:
    """Decode a binary workbook if the file signature matches, falling back to a text export."""
    is_workbook = substring(content, 1, len(xls.SIGNATURE)) == lit(xls.SIGNATURE)
    return coalesce(
        decode_workbook(when(is_workbook, content)), decode_text_export(content)
    )


def decode_sheets(
    files_df: DataFrame, decoder: SheetDecoder = decode_text_export
) -> DataFrame:
    """Convert ``file_name`` and ``content`` to ``source_file`` and ``grid``; blanks become null.

    Two optional columns are passed through: ``arrival`` (default 0), a bigint sort key that takes
    precedence over the file name, and ``read_error`` (default null).
    """

    def nullify_blanks(row: Column) -> Column:
        return transform(row, lambda cell: when(~cell.isin(*BLANK_CELLS), cell))

    grid = transform(decoder(col("content")), nullify_blanks)
    defaults = {"arrival": "0L", "read_error": "string(NULL)"}
    optional_columns = (
        expr(n if n in files_df.columns else value).alias(n)
        for n, value in defaults.items()
    )
    return files_df.select(
        col("file_name").alias("source_file"), *optional_columns, grid.alias("grid")
    )


def explode_sheet_cells(sheets_df: DataFrame) -> DataFrame:
    """Return one row per non-blank cell, and one ``error`` row per undecodable sheet."""
    return (
        sheets_df.selectExpr(
            "source_file",
            f"if(grid IS NULL, '{UNDECODABLE}', NULL) AS error",
            "posexplode_outer(grid) AS (row_idx, line)",
        )
        .selectExpr(
            "source_file",
            "error",
            "row_idx",
            "posexplode_outer(line) AS (col_idx, value)",
        )
        .filter("value IS NOT NULL OR error IS NOT NULL")
        .fillna({"row_idx": -1, "col_idx": -1})
        .select("source_file", "row_idx", "col_idx", "value", "error")
    )
