"""Tests for training on binned data, where each cell (bin combination) is weighted by row count."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from pricewright.models import cells, search, trend
from pricewright.models.trend import TreeParams
from pricewright.operators.features import FEATURES
from pricewright.session import materialize
from tests.support.snapshot import assert_same_rows, collect_rows

ROW_COUNT = 6000
MAX_CELLS = 3 * 8 * 4 * 2


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with fewer distinct feature values than bins. Low RSI favors a target of 1."""
    price_exprs = [
        f"double(id % 3) AS {name}"
        for name in FEATURES
        if name not in ("rsi", "volume")
    ]
    df = spark.range(ROW_COUNT, numPartitions=2).selectExpr(
        "id",
        *price_exprs,
        "double(pmod(hash(id, 1), 8)) AS rsi",
        "double(pmod(hash(id, 2), 4)) AS volume",
        "int(pmod(hash(id, 3), 12) > rsi + volume) AS target",
        "if(id % 5 = 0, 'test', 'train') AS split",
    )
    return materialize(df)


@pytest.fixture
def task_sizes(monkeypatch):
    """Record the row count of each input partition for every ``GBTClassifier.fit`` call."""
    sizes_per_fit = []
    original_fit = GBTClassifier.fit

    def fit_spy(estimator, df):
        sizes_per_fit.append(
            [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    return sizes_per_fit


def test_binned_search_matches_unbinned_search(rows, task_sizes, monkeypatch):
    trial_params = {0: TreeParams(4, 2), 1: TreeParams(3, 3, 0.3, max_bins=16)}
    unbinned_trials = search.Holdout(rows, stop_early=True).run_trials(trial_params)
    monkeypatch.setattr(cells, "FEW_ROWS", 1000)

    assert (
        search.Holdout(rows, stop_early=True).run_trials(trial_params)
        == unbinned_trials
    )
    assert [sum(sizes) <= 2 * MAX_CELLS for sizes in task_sizes] == [
        False,
        False,
        True,
        True,
    ]


def test_quantile_bins_are_balanced_complete_and_independent_of_partitioning(spark):
    input_df = spark.range(60_000).selectExpr(
        "exp(id / 5000) AS close", "7D AS low", "1 AS target"
    )
    bins, coalesced_bins = (
        cells.fit_quantile_bins(df, ["close", "low"], 8, seed=1)
        for df in (input_df, input_df.coalesce(1))
    )
    sizes = [
        cell[cells.WEIGHT_COLUMN]
        for cell in cells.count_by_bins(input_df, bins).collect()
    ]
    assert bins.getSplitsArray() == coalesced_bins.getSplitsArray()
    assert sum(sizes) == 60_000 and sizes == pytest.approx([7500] * 8, rel=0.1)


def test_saved_binned_model_matches_unbinned_predictions(
    rows, task_sizes, monkeypatch, tmp_path
):
    unbinned_model = trend.fit_trend_model(rows, TreeParams(3, 3))
    monkeypatch.setattr(cells, "FEW_ROWS", 1000)
    binned_model = trend.fit_trend_model(rows, TreeParams(4, 3))
    trend.truncate_ensemble(binned_model, 3).save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))

    scoring_df = rows.filter("id < 300").withColumn(
        "low", expr("decode(id, 0, NULL, 1, double('nan'), 2, double('inf'), low)")
    )
    assert sum(task_sizes[0]) == ROW_COUNT and sum(task_sizes[1]) <= MAX_CELLS
    assert_same_rows(
        *(
            collect_rows(trend.predict(m, scoring_df).drop("low"))
            for m in (loaded_model, unbinned_model)
        )
    )


def test_partition_size_is_bounded_when_every_row_has_unique_bins(
    rows, task_sizes, monkeypatch
):
    monkeypatch.setattr(cells, "FEW_ROWS", 1000)
    monkeypatch.setattr(trend, "CELLS_PER_TASK", 500)
    unique_df = rows.withColumns(
        {name: F.hash("id", lit(name)).cast("double") for name in FEATURES}
    )
    for count in (ROW_COUNT // 4, ROW_COUNT):
        trend.fit_trend_model(unique_df.filter(col("id") < count), TreeParams(1, 1))
        assert sum(task_sizes[-1]) == count and max(task_sizes[-1]) < 600
