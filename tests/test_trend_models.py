"""Tests for boosting, hyperparameter search and the run registry, using data with a known signal."""

import random
from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from pricewright.models import forest, search, trend
from pricewright.models.registry import NoCandidateError, Registry, Run
from pricewright.models.trend import TreeParams
from pricewright.operators.bars import get_latest_bars
from pricewright.operators.features import FEATURES
from pricewright.operators.splits import IS_TEST, IS_TRAIN
from pricewright.plans import symbol_models, trend_training
from pricewright.session import materialize
from tests.support.odd_rows import HOUR, NOON, make_bar_rows
from tests.support.snapshot import assert_same_rows, create_df, collect_rows

TINY_SPACE = search.SearchSpace(n_estimators=(2, 4), max_depth=(2, 3))
BINS = 16


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic feature rows whose target is 1 exactly when RSI < 0.5 and volume > 0.25."""
    rng, rows = random.Random(3), []
    for index in range(1500):
        row = {name: rng.random() for name in FEATURES}
        row["target"] = int(row["rsi"] < 0.5 and row["volume"] > 0.25)
        split = "test" if index % 5 == 0 else "train"
        rows.append(
            row | {"symbol": "A", "open_time": NOON + index * HOUR, "split": split}
        )
    schema = ", ".join(f"{name} double" for name in FEATURES)
    schema += ", target int, symbol string, open_time timestamp, split string"
    return materialize(create_df(spark, schema, rows).coalesce(2))


def test_boosting_on_aggregated_counts_matches_row_level_boosting():
    rng = np.random.default_rng(0)
    params = TreeParams(20, max_depth=3, max_bins=BINS)
    edges = np.tile(np.append(np.arange(BINS - 1), np.inf), (2, 1))
    bins = rng.integers(0, BINS, (2, 5000))
    labels = rng.binomial(1, (bins[0] + bins[1] % 3) / 20)
    unique_bins, inverse_indices = np.unique(bins, axis=1, return_inverse=True)
    counts = np.array(
        [np.bincount(inverse_indices, weights) for weights in (1 - labels, labels)]
    )

    row_model = forest.fit_boosted_trees(
        edges, bins, np.stack([1 - labels, labels]), params, seed=1
    )
    aggregated_model = forest.fit_boosted_trees(
        edges, unique_bins, counts, params, seed=1
    )

    log_odds = forest.predict_log_odds(aggregated_model, bins)
    np.testing.assert_allclose(log_odds, forest.predict_log_odds(row_model, bins))
    assert np.corrcoef(forest.sigmoid(log_odds), bins[0] + bins[1] % 3)[0, 1] > 0.95


def test_stump_leaf_values_equal_one_newton_step():
    edges = np.append(np.arange(BINS - 1), np.inf)[None]
    counts = np.array([[30, 10], [10, 50]])
    params = TreeParams(1, 1, 0.5, max_bins=BINS)
    [stump] = forest.fit_boosted_trees(
        edges, np.array([[3, 9]]), counts, params, seed=1
    )
    assert stump["threshold"] == [3]
    np.testing.assert_allclose(
        stump["leaf"], [0.5 * -10 / (40 / 4 + 1), 0.5 * 20 / (60 / 4 + 1)]
    )


@pytest.mark.parametrize(
    "settings", [TreeParams(3, 2), TreeParams(60, 3, 0.2, 0.8, 0.8)]
)
def test_model_save_and_load_preserves_predictions(planted, tmp_path, settings):
    fitted_model = trend.fit_trend_model(planted.filter(IS_TRAIN), settings)
    fitted_model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))

    test_df = planted.filter(IS_TEST)
    predictions_df = trend.predict(
        loaded_model, test_df.select(*reversed(test_df.columns))
    )
    assert loaded_model.stages[-1].getNumTrees == settings.n_estimators
    assert trend.score(predictions_df).accuracy > 0.95
    assert_same_rows(
        collect_rows(predictions_df), collect_rows(trend.predict(fitted_model, test_df))
    )
    null_feature_df = test_df.selectExpr("* EXCEPT (low)", "double(NULL) AS low")
    assert trend.score(trend.predict(loaded_model, null_feature_df)).accuracy is None


def test_trials_are_reported_as_they_finish(planted):
    params_by_trial = {4: TreeParams(1, 1), 7: TreeParams(25, 4, 0.2, 0.7, 0.7)}
    reported_trials = []
    trials = search.Holdout(planted).run_trials(params_by_trial, reported_trials.extend)
    assert set(reported_trials) == set(trials)
    assert search.best_trial(trials).number == 7


def test_truncated_ensemble_matches_model_fitted_with_fewer_trees(planted):
    params = TreeParams(12, 3, 0.2, 0.7, 0.7)
    test_df = planted.filter(IS_TEST)
    truncated_model = trend.truncate_ensemble(
        trend.fit_trend_model(planted.filter(IS_TRAIN), params), 5
    )
    reference_model = trend.fit_trend_model(
        planted.filter(IS_TRAIN), replace(params, n_estimators=5)
    )
    assert_same_rows(
        collect_rows(trend.predict(truncated_model, test_df)),
        collect_rows(trend.predict(reference_model, test_df)),
    )


@pytest.mark.parametrize("seed", range(20))
def test_sampled_params_are_distinct_and_span_each_range(seed):
    samples = search.sample_params(search.FULL_SPACE, 15, seed)
    assert len(set(samples)) == 15
    for name, (low, high) in asdict(search.FULL_SPACE).items():
        values = [getattr(params, name) for params in samples]
        margin = 0.42 * (high - low)
        assert low <= min(values) < low + margin and high - margin < max(values) <= high


def test_sampling_is_reproducible_and_earliest_trial_wins_ties():
    samples = search.sample_params(search.FULL_SPACE, 15, seed=1)
    assert samples == search.sample_params(search.FULL_SPACE, 15, seed=1)
    assert samples != search.sample_params(search.FULL_SPACE, 15, seed=2)
    trials = [
        search.Trial(number, samples[0], accuracy)
        for number, accuracy in [(2, 0.6), (1, 0.6), (0, 0.5)]
    ]
    assert search.best_trial(trials).number == 1


def test_adaptive_search_converges_toward_optimum():
    class FakeHoldout:
        def run_trials(self, params_by_trial):
            return [
                search.Trial(n, params, -abs(params.learning_rate - 0.05))
                for n, params in params_by_trial.items()
            ]

    waves = search.adaptive_search(FakeHoldout(), waves=4, trials_per_wave=10)
    first_error, *_, last_error = (
        -np.mean([trial.accuracy for trial in wave]) for wave in waves
    )
    assert last_error < first_error / 2


def test_interrupted_study_resumes_at_refit(spark, store, monkeypatch):
    registry = Registry(store)
    study = trend_training.Study(trials=3, space=TINY_SPACE)
    bars_df = get_latest_bars(
        create_df(
            spark, "bars", make_bar_rows("A", [10.0 + n * 7 % 11 for n in range(200)])
        )
    )

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Registry, "save_model", simulate_crash)
        trend_training.tune_and_train(registry, bars_df, study)
    with pytest.raises(NoCandidateError):
        registry.load_candidate(study.experiment)

    monkeypatch.setattr(search.Holdout, "run_trials", simulate_crash)
    runs_df = trend_training.tune_and_train(registry, bars_df, study)

    run_names = sorted(run.run_name for run in runs_df.collect())
    assert run_names == ["final_model", "trial_0", "trial_1", "trial_2"]
    assert registry.load_candidate(study.experiment).run_name == "final_model"
    [study_run] = registry.runs().filter("run_name = 'study'").collect()
    assert {run.parent_run_id for run in registry.runs().collect()} == {
        None,
        study_run.run_id,
    }


def test_latest_candidate_is_served_regardless_of_accuracy(store):
    registry = Registry(store)
    model_path = registry.save_model(PipelineModel([]))
    candidate = Run(
        "ours", "", tags={"model_type": "production_candidate"}, model_path=model_path
    )
    runs = [
        replace(candidate, run_name="better", metrics={"final_accuracy": 0.9}),
        replace(candidate, run_name="newer", metrics={"final_accuracy": 0.6}),
        replace(candidate, run_name="untagged", tags={}),
        replace(candidate, experiment="theirs", model_path=None),
    ]
    registry.record(
        [
            replace(r, run_id=str(n), start_time=NOON + n * HOUR)
            for n, r in enumerate(runs)
        ]
    )
    registry.record_table(registry.runs())

    assert registry.runs().count() == 4
    assert registry.load_candidate("ours").run_name == "newer"
    with pytest.raises(NoCandidateError, match="no saved model"):
        registry.load_candidate("theirs")


def test_per_symbol_models_are_trained_independently(store, planted):
    subset_df = planted.filter(planted.open_time < NOON + 500 * HOUR)
    inverted_df = subset_df.selectExpr(
        "* EXCEPT (symbol, target)", "'B' AS symbol", "1 - target AS target"
    )
    always_up_df = subset_df.selectExpr(
        "* EXCEPT (symbol, target)", "'C' AS symbol", "1 AS target"
    )
    registry = Registry(store)
    features_df = planted.unionByName(inverted_df).unionByName(always_up_df)
    params = TreeParams(3, 2, max_bins=6)

    backtest_df = symbol_models.backtest_symbol_models(registry, features_df, params)

    scores = {
        run.experiment: run.metrics["accuracy"] for run in registry.runs().collect()
    }
    assert (
        scores["trend_A"] > 0.9 and scores["trend_B"] > 0.9 and scores["trend_C"] == 1
    )
    assert {run.params["max_bins"] for run in registry.runs().collect()} == {"6"}

    symbol_models.fit_symbol_models(store, planted.filter(IS_TRAIN), params)

    after_refit_df = symbol_models.predict_by_symbol(store, features_df.filter(IS_TEST))
    assert_same_rows(collect_rows(after_refit_df), collect_rows(backtest_df))
    small_blocks_df = symbol_models.predict_by_symbol(
        store, features_df.filter(IS_TEST), block_rows=2
    )
    assert_same_rows(collect_rows(small_blocks_df), collect_rows(backtest_df))


def test_fit_raises_on_empty_training_set(planted):
    with pytest.raises(trend.NoTrainingRowsError):
        trend.fit_trend_model(
            planted.filter("target = 2"), TreeParams(n_estimators=100)
        )
