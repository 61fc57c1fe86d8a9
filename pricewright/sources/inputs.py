"""Readers that load input tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.schemas import INPUT_SCHEMAS

# Tables in which each row contains a raw document that needs parsing.
DOCUMENT_TABLES = (
    "kline_pages",
    "score_requests",
    "price_responses",
    "landing_files",
    "landing_workbooks",
)


def read_input(
    spark: SparkSession,
    path: str,
    table_name: str,
    file_format: str = "parquet",
    parsed: bool = True,
) -> DataFrame:
    """Read the files at ``path`` using the schema of the named input table.

    Spark sizes scan tasks by compressed bytes, which is a poor estimate of parsing cost. Document
    tables that will be ``parsed`` are therefore repartitioned if they have fewer partitions than
    there are cores. Larger inputs are never shuffled here.
    """
    df = spark.read.format(file_format).schema(INPUT_SCHEMAS[table_name]).load(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        parsed
        and table_name in DOCUMENT_TABLES
        and df.rdd.getNumPartitions() < parallelism
    ):
        return df.repartition(parallelism)
    return df


def load(
    spark: SparkSession, data_dir: str, table_name: str, parsed: bool = True
) -> DataFrame:
    """Read an input table from ``<data_dir>/<table_name>.parquet``."""
    return read_input(
        spark, f"{data_dir}/{table_name}.parquet", table_name, parsed=parsed
    )
