"""Table definitions and setup for the price store."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit

from pricewright.schemas import INPUT_SCHEMAS, column_names
from pricewright.session import run_concurrently
from pricewright.sources.store import Partitioning, Store, TableSpec

# The extra lineage columns identify the response and record that last wrote each row, if any.
CITY_PRICES = TableSpec(
    "city_prices",
    f"{INPUT_SCHEMAS['city_prices']}, response_id bigint, record_idx bigint",
    Partitioning.by_date("capture_date"),
)
# Bulletin loads are append-only and never rewrite a partition, so monthly partitions suffice.
WHOLESALE_PRICES = TableSpec(
    "wholesale_prices",
    INPUT_SCHEMAS["wholesale_prices"],
    Partitioning.by_month_of_date("report_date"),
)
# New entries have the highest ids, so a run rewrites only the ledger's latest partitions.
FILE_LEDGER = TableSpec(
    "file_ledger", INPUT_SCHEMAS["file_ledger"], Partitioning("block", "id div 1000000")
)

PRICE_TABLES = (CITY_PRICES, WHOLESALE_PRICES, FILE_LEDGER)


def create_price_tables(store: Store) -> None:
    """Create each table in `PRICE_TABLES` if it does not exist."""
    for spec in PRICE_TABLES:
        store.table(spec)


def import_existing_rows(
    store: Store, source_dfs: Mapping[TableSpec, DataFrame]
) -> None:
    """Insert rows with preassigned ids into their tables, skipping ids that already exist."""

    def load_table(spec: TableSpec, df: DataFrame) -> None:
        missing_cols = {
            name: lit(None) for name in spec.columns if name not in df.columns
        }
        store.table(spec).insert_absent(df.withColumns(missing_cols), ["id"])

    run_concurrently(
        store.spark, [partial(load_table, spec, df) for spec, df in source_dfs.items()]
    )


def describe_price_tables(store: Store) -> DataFrame:
    """Return the type, row count and null count of each input schema column in `PRICE_TABLES`."""

    def describe_table(spec: TableSpec) -> DataFrame:
        df = store.read(spec).select(*column_names(INPUT_SCHEMAS[spec.name]))
        stat_exprs = (
            f"""struct('{spec.name}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type,
                       count(*) AS row_count, count(*) - count({name}) AS null_count)"""
            for name, dtype in df.dtypes
        )
        return df.agg(array(*map(expr, stat_exprs)).alias("lines")).select(
            inline("lines")
        )

    return reduce(DataFrame.union, map(describe_table, PRICE_TABLES))
