"""Tests for query plan properties that affect performance on a cluster."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from pricewright.operators.first_load import compute_row_outcomes
from pricewright.operators.keyed import assign_ids
from pricewright.operators.monitoring import evaluate_predictions
from pricewright.plans.tables import CITY_PRICES
from pricewright.plans.trend_training import split_feature_keys, split_features
from pricewright.queries import bars, bulletins, reports, runs
from pricewright.queries.snapshot import load_bars
from pricewright.sources.price_xml import flatten_responses
from pricewright.sources.sheets import (
    decode_sheets,
    decode_workbook,
    explode_sheet_cells,
)

ROW_COUNT = 30_000


def get_executed_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def nullify_columns(df, *columns):
    return df.withColumns(
        {name: lit(None).cast(df.schema[name].dataType) for name in columns}
    )


@pytest.fixture
def hot(spark, configure):
    """Return skewed prices (half share one key) and lower Spark's size thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id",
        "id AS record_id",
        "id % 2 * id AS product_code",
        "string(product_code) AS product_name",
        "'Cali' AS city_name",
        "DATE '2025-07-04' AS capture_date",
        "capture_date AS report_date",
        "double(id) AS average_price",
        "double(id) AS price",
        "timestamp_seconds(id) AS created_at",
        "id AS response_id",
        "id AS record_idx",
        "string(id) AS source_file",
        "id AS arrival",
    )


def test_assign_ids_is_unique_and_nearly_dense_without_single_partition(spark):
    with_ids_df = assign_ids(
        spark.range(ROW_COUNT).toDF("number"), ["number"], above=1000
    )
    ids = with_ids_df.toArrow()["id"].to_pylist()
    assert (
        len(set(ids)) == ROW_COUNT
        and 1000 < min(ids)
        and max(ids) < 1000 + 1.25 * ROW_COUNT
    )
    assert "SinglePartition" not in get_executed_plan(with_ids_df)


def test_scans_use_column_pruning_and_predicate_pushdown(snapshot, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_query_plan(query) -> str:
        return get_executed_plan(query(snapshot.spark, str(snapshot.folder)))

    assert "volume" not in get_query_plan(bars.next_bar_labels)
    assert "ReadSchema: struct<source_file:string>" in get_query_plan(
        reports.reconcile_ledger
    )
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(kind,tag\)",
        get_query_plan(runs.latest_candidate_run),
    )


def test_python_udf_runs_once_and_only_for_rsi(snapshot):
    query_args = snapshot.spark, str(snapshot.folder)
    python_node_pattern = re.compile("Arrow|Python|Pandas")
    assert not python_node_pattern.search(
        get_executed_plan(bars.moving_averages(*query_args))
    )
    assert not python_node_pattern.search(
        get_executed_plan(bars.chronological_split(*query_args))
    )
    assert (
        len(
            python_node_pattern.findall(
                get_executed_plan(split_features(load_bars(*query_args)))
            )
        )
        == 1
    )


def test_file_discovery_does_not_shuffle_file_content(snapshot):
    new_files_df = bulletins.discover_new_files(snapshot.spark, str(snapshot.folder))
    assert "RoundRobinPartitioning" not in get_executed_plan(new_files_df)


def test_max_id_uses_parquet_aggregate_pushdown(hot, store):
    store.table(CITY_PRICES).append(hot)
    max_id_df = store.footer_session.read.parquet(
        store.path(CITY_PRICES.name)
    ).selectExpr("max(id)")
    assert "PushedAggregation: [MAX(id)]" in get_executed_plan(max_id_df)
    assert store.table(CITY_PRICES).greatest("id") == ROW_COUNT - 1


def test_skewed_partition_is_written_by_multiple_tasks(hot, store):
    store.table(CITY_PRICES).append(hot)
    files = store.read(CITY_PRICES).inputFiles()
    assert len(files) > 1 and {Path(file).parent.name for file in files} == {
        "day=20250704"
    }


@pytest.fixture
def many_bars(spark):
    """Return hourly bars for 40 symbols, with 1 to 79 bars per symbol."""
    return spark.range(1600, numPartitions=2).selectExpr(
        "string(int(sqrt(id))) AS symbol",
        "timestamp_seconds(id * 3600) AS open_time",
        *(f"double(id % 7) AS {name}" for name in ("open", "high", "low", "close")),
        "if(id % 13 = 0, NULL, 1D) AS volume",
    )


@pytest.mark.parametrize("test_share", [0.2, 0.7])
def test_train_test_split_does_not_shuffle_feature_rows(many_bars, test_share):
    split_df = split_features(many_bars, test_share)
    keys_df = split_feature_keys(many_bars, test_share)
    assert "hashpartitioning" not in get_executed_plan(split_df)
    assert sorted(split_df.select(*keys_df.columns).collect()) == sorted(
        keys_df.collect()
    )


def test_responses_are_parsed_in_small_batches(spark):
    # Synthetic XML responses.
    responses_df = spark.range(250, numPartitions=1).selectExpr(
        "id AS response_id",
        "timestamp_seconds(id) AS fetched_at",
        "concat('<a><return><codProducto>', id, '</codProducto></return></a>') AS envelope",
    )
    records_df = flatten_responses(responses_df)
    assert re.findall(r"\w+EvalPython", get_executed_plan(records_df)) == [
        "BatchEvalPython"
    ]
    assert records_df.where("product_code = response_id").count() == 250


def test_evaluate_predictions_prefilters_bars_with_semi_joins(many_bars):
    requested_df = many_bars.where("symbol = '2'")
    predictions_df = requested_df.selectExpr(
        "*", "unix_seconds(open_time) AS request_id", "1 AS prediction"
    )
    labels_df = many_bars.withColumn("next_close", lit(4.5))
    evaluated_df = evaluate_predictions(
        predictions_df, labels_df, many_bars.where("close > 4")
    )
    assert get_executed_plan(evaluated_df).count("LeftSemi") == 2
    assert sorted(
        evaluated_df.select("close", "correct", "seen_in_training").collect()
    ) == [(close, close < 4.5, close > 4) for close in (0, 1, 4, 5, 6)]


def test_workbooks_are_parsed_in_small_batches(spark):
    # Synthetic corrupt files.
    files_df = spark.range(250).selectExpr(
        "string(id) AS file_name", "unhex(hex(id)) AS content"
    )
    cells_df = explode_sheet_cells(decode_sheets(files_df, decode_workbook))
    assert re.findall(r"\w+EvalPython", get_executed_plan(cells_df)) == [
        "BatchEvalPython"
    ]
    assert cells_df.where("error = 'undecodable'").count() == 250
