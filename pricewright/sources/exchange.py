"""CSV and JSON Lines readers and writers for exchanging tables with other systems."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import col, concat, count, expr, lit

from pricewright.functions.numbers import finite_or_null
from pricewright.schemas import BAR_SCHEMA, BAR_COLUMNS, BAR_VALUES
from pricewright.session import create_local_dataframe
from pricewright.sources.paths import SharedPath

# Quoted symbols may contain newlines, so CSV files are not splittable. This limit keeps them small.
CSV_ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}


def write_bars_csv(bars_df: DataFrame, folder: str) -> int:
    """Overwrite ``folder`` with CSV files (header, UTC timestamps) and return the row count."""
    _check_safe_to_overwrite(bars_df.sparkSession, folder)
    observation = Observation()
    (
        bars_df.select(*BAR_COLUMNS)
        .observe(observation, count("*").alias("rows"))
        .write.options(**_CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE)
        .csv(folder, mode="overwrite", timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
    )
    return observation.get["rows"]


def read_bars_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read bars from CSV files. A row that does not match the schema fails the job."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.csv(folder, schema=BAR_SCHEMA).fillna({"symbol": ""})


def write_symbol_csvs(bars_df: DataFrame, folder: str) -> DataFrame:
    """Overwrite each symbol's CSV partition and return the ``symbol`` to ``subfolder`` mapping.

    Files have six columns and are sorted by time. Timestamps are UTC, with fractional seconds only
    when nonzero, and non-finite values are written as empty fields. Long series span several files.
    Symbols may contain any character, so subfolder names use their alphanumerics plus a hash.
    """
    partition_value = expr(
        "left(regexp_replace(symbol, '[^A-Za-z0-9]', ''), 32) || '-' || md5(symbol)"
    )
    utc_time_sql = (
        "timestampadd(MICROSECOND, unix_micros(open_time), TIMESTAMP_NTZ '1970-01-01')"
    )
    value_cols = (finite_or_null(col(name)).alias(name) for name in BAR_VALUES)
    (
        bars_df.withColumn("symbol", partition_value)
        .repartitionByRange("symbol", "open_time")
        .sortWithinPartitions("symbol", "open_time")
        .select("symbol", expr(f"string({utc_time_sql}) AS open_time"), *value_cols)
        .write.partitionBy("symbol")
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=CSV_ROWS_PER_FILE)
        .csv(folder, mode="overwrite", header=True)
    )
    subfolder = concat(lit("symbol="), partition_value).alias("subfolder")
    return bars_df.select("symbol").distinct().select("symbol", subfolder)


def read_symbol_folders(folder: str, symbol_folders_df: DataFrame) -> DataFrame:
    """Read bars from six-column CSV files, using a ``subfolder`` to ``symbol`` mapping.

    The mapping is joined as a DataFrame, so it can be any size. Unmapped subfolders yield no rows.
    """
    csv_df = _create_symbol_csv_reader(symbol_folders_df.sparkSession).csv(
        _escape_glob(folder), recursiveFileLookup=True
    )
    subfolder = expr(
        "url_decode(replace(split_part(_metadata.file_path, '/', -2), '+', '%2B'))"
    )
    return (
        csv_df.withColumn("subfolder", subfolder)
        .join(symbol_folders_df, "subfolder")
        .select(*BAR_COLUMNS)
    )


def read_symbol_csvs(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read bars from the six-column CSV file or folder given for each symbol.

    A row that does not match the schema fails the job.
    """
    if not paths:
        return create_local_dataframe(spark, [], BAR_SCHEMA)
    symbol_paths = [
        {"symbol": s, "path": SharedPath(spark, p).qualified()}
        for s, p in paths.items()
    ]
    escaped_paths = sorted({_escape_glob(entry["path"]) for entry in symbol_paths})
    if hidden_paths := [
        path for path in escaped_paths if path.rpartition("/")[2].startswith(("_", "."))
    ]:
        raise ValueError(
            f"Spark would pass over {hidden_paths[0]}, whose name marks it as hidden."
        )
    csv_df = _create_symbol_csv_reader(spark).csv(escaped_paths)

    path_sql = "url_decode(replace(regexp_replace(_metadata.file_path, ':///', ':/'), '+', '%2B'))"
    file_or_folder = expr(
        f"explode(array({path_sql}, regexp_replace({path_sql}, '/[^/]*$', '')))"
    )
    symbols_df = create_local_dataframe(
        spark, symbol_paths, "symbol string, path string"
    )
    return (
        csv_df.withColumn("path", file_or_folder)
        .join(symbols_df, "path")
        .select(*BAR_COLUMNS)
    )


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with JSON Lines. JSON has no NaN or infinity, so these become null."""
    _check_safe_to_overwrite(df.sparkSession, folder)
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    sanitized_df = df.withColumns(
        {name: finite_or_null(df[name]) for name in float_cols}
    )
    sanitized_df.write.options(ignoreNullFields=False, timeZone="UTC").json(
        folder, mode="overwrite"
    )


def read_json_lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read JSON Lines files. A record that does not match the schema fails the job."""
    return spark.read.options(mode="FAILFAST", timeZone="UTC").json(
        folder, schema=schema
    )


def _create_symbol_csv_reader(spark: SparkSession) -> DataFrameReader:
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
    return reader.schema(BAR_SCHEMA.partition(", ")[2])


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise `FileExistsError` if the folder contains anything other than Spark output."""
    # A single glob matching all names that are not hidden and do not start with "part-".
    non_output_glob = "{[!_.p]*,p,p[!a]*,pa,pa[!r]*,par,par[!t]*,part,part[!-]*}"
    if unexpected_names := SharedPath(spark, folder).names(non_output_glob):
        raise FileExistsError(
            f"{folder} is not an output folder: it holds {unexpected_names[0]}."
        )
