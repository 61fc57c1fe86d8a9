"""Train, tune and backtest the direction model.

Features are materialized once in the shared folder because every fit reads them several times.
"""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricewright.models import search
from pricewright.models.registry import Registry, Run
from pricewright.models.trend import (
    DEFAULT_SEED,
    QUICK_PARAMS,
    TreeParams,
    fit_trend_model,
    predict,
    score,
)
from pricewright.operators.bars import BAR_SERIES
from pricewright.operators.features import (
    FEATURES,
    get_feature_keys,
    build_feature_rows,
)
from pricewright.operators.keyed import join_lookup
from pricewright.operators.runs import CANDIDATE_TAG_VALUE, CANDIDATE_TAG
from pricewright.operators.splits import (
    IS_TEST,
    IS_TRAIN,
    assign_chronological_folds,
    chronological_split,
    get_first_test_rows,
)
from pricewright.schemas import BAR_KEY
from pricewright.session import (
    Scratch,
    create_local_dataframe,
    materialize,
    run_concurrently,
)

log = logging.getLogger(__name__)

TREND_EXPERIMENT = "trend_direction"

# Hyperparameters for a candidate trained without tuning. Every tree requires full passes over the
# data, so use few trees with a moderate learning rate rather than many with a low one.
UNTUNED_SETTINGS = TreeParams(n_estimators=20, max_depth=3, learning_rate=0.1)


@dataclass(frozen=True)
class Study:
    """A hyperparameter tuning study. The same study always samples the same hyperparameters."""

    experiment: str = TREND_EXPERIMENT
    trials: int = 15
    space: search.SearchSpace = search.FULL_SPACE
    seed: int = DEFAULT_SEED


FULL_STUDY = Study()


def split_features(bars: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Build features from current bars and add a chronological train/test ``split`` column."""
    df = build_feature_rows(bars)
    with Scratch(bars.sparkSession) as scratch:
        first_test_rows = get_first_test_rows(
            scratch.keep(df.select(*BAR_KEY)), BAR_SERIES, test_share
        )
        # Materialize the cutoffs so Spark sees they are small and avoids shuffling the features.
        cutoffs = materialize(first_test_rows.withColumnRenamed("open_time", "cut"))
    df = join_lookup(df, cutoffs, ["symbol"])
    return df.selectExpr(
        "* EXCEPT (cut)", "if(open_time >= cut, 'test', 'train') AS split"
    )


def split_feature_keys(bars: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Like `split_features`, but split only the keys, without computing indicators."""
    return chronological_split(get_feature_keys(bars), BAR_SERIES, test_share)


def train_candidate(
    registry: Registry,
    train_df: DataFrame,
    tree_params: TreeParams = UNTUNED_SETTINGS,
    run: Run | None = None,
    seed: int = DEFAULT_SEED,
) -> PipelineModel:
    """Fit a model on all of ``train_df``, save it, and only then register it as the candidate.

    ``final_accuracy`` is measured on the training data, so it is an optimistic estimate.
    """
    run = run or Run(TREND_EXPERIMENT, "final_model")
    model = fit_trend_model(train_df, tree_params, seed=seed)
    path, (row_count, accuracy) = run_concurrently(
        train_df.sparkSession,
        [partial(registry.save_model, model), lambda: score(predict(model, train_df))],
    )
    metrics = {
        "final_accuracy": accuracy,
        "fit_rows": row_count,
        "scored_rows": row_count,
    }
    tags = {CANDIDATE_TAG: CANDIDATE_TAG_VALUE}
    registry.record(
        [
            replace(
                run,
                params=asdict(tree_params),
                metrics=metrics,
                tags=tags,
                model_path=path,
            )
        ]
    )
    return model


def tune_and_train(registry: Registry, bars: DataFrame, study: Study) -> DataFrame:
    """Tune on a holdout set, refit the best model on all rows, and return the recorded runs.

    A study is identified by its parameters and a checksum of its input. Rerunning it on the same
    data resumes from the runs already recorded.
    """
    with Scratch(bars.sparkSession) as scratch:
        split_df, stats = scratch.keep_and_measure(
            split_features(bars),
            fit_rows=f"count_if({IS_TRAIN})",
            scored_rows=f"count_if({IS_TEST})",
            checksum="bit_xor(xxhash64(symbol, open_time, open, high, low, close, volume))",
        )
        study_id = hashlib.sha256(
            repr((study, sorted(stats.items()))).encode()
        ).hexdigest()[:32]
        del stats["checksum"]
        accuracy_by_run = {
            run.run_name: run.accuracy
            for run in get_study_runs(registry, study_id).collect()
        }
        if "final_model" not in accuracy_by_run:
            best = _tune(registry, split_df, study, study_id, accuracy_by_run, stats)
            log.info(
                "Trial %d is best, with an accuracy of %.4f.",
                best.number,
                best.accuracy,
            )
            final_run = Run(study.experiment, "final_model", parent_run_id=study_id)
            train_candidate(registry, split_df, best.settings, final_run, study.seed)
    return get_study_runs(registry, study_id)


def get_study_runs(registry: Registry, study_id: str) -> DataFrame:
    """Return a study's trials and final run, with their hyperparameters and accuracy."""
    return (
        registry.runs()
        .filter(col("parent_run_id") == study_id)
        .selectExpr(
            "run_name",
            "int(params.n_estimators) AS n_estimators",
            "int(params.max_depth) AS max_depth",
            "double(params.learning_rate) AS learning_rate",
            "double(params.subsample) AS subsample",
            "double(params.colsample_bytree) AS colsample_bytree",
            "bigint(metrics.fit_rows) AS fit_rows",
            "bigint(metrics.scored_rows) AS scored_rows",
            "coalesce(metrics.accuracy, metrics.final_accuracy) AS accuracy",
            f"tags.{CANDIDATE_TAG} AS model_type",
        )
    )


def backtest(
    registry: Registry,
    split_df: DataFrame,
    experiment: str = TREND_EXPERIMENT,
    tree_params: TreeParams = QUICK_PARAMS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit on the training set and return the saved model's predictions for the test set.

    The run is recorded with its test accuracy but is not tagged as a candidate.
    """
    run = Run(experiment, "backtest", asdict(tree_params))
    df = materialize(split_df)
    path = registry.save_model(
        fit_trend_model(df.filter(IS_TRAIN), tree_params, features)
    )
    predictions = predict(PipelineModel.load(path), df.filter(IS_TEST))
    metrics = {"accuracy": score(predictions).accuracy}
    registry.record([replace(run, metrics=metrics, model_path=path)])
    return predictions


def run_walk_forward_validation(
    bars: DataFrame, num_folds: int = 5, tree_params: TreeParams = QUICK_PARAMS
) -> DataFrame:
    """Split each symbol into chronological folds; test each with a model fit on all prior folds."""
    spark = bars.sparkSession

    def run_fold(df: DataFrame, fold: int) -> dict:
        train_df = df.filter(col("part") < fold)
        test_df = df.filter(col("part") == fold)
        row_counts = df.selectExpr(
            f"{fold} AS fold",
            f"count_if(part < {fold}) AS train_rows",
            f"count_if(part = {fold}) AS test_rows",
            f"count_if(part = {fold} AND target = 1) AS up_rows",
        ).collect()[0]
        if not row_counts.test_rows:
            return row_counts.asDict()
        test_score = score(predict(fit_trend_model(train_df, tree_params), test_df))
        return {**row_counts.asDict(), "accuracy": test_score.accuracy}

    with Scratch(spark) as scratch:
        df = scratch.keep(
            assign_chronological_folds(build_feature_rows(bars), BAR_SERIES, num_folds)
        )
        tasks = [partial(run_fold, df, fold) for fold in range(1, num_folds)]
        fold_results = run_concurrently(spark, tasks, search.MAX_PARALLEL_FITS)
    schema = (
        "fold int, train_rows bigint, test_rows bigint, up_rows bigint, accuracy double"
    )
    return create_local_dataframe(spark, fold_results, schema)


def _tune(
    registry: Registry,
    split_df: DataFrame,
    study: Study,
    study_id: str,
    accuracy_by_run: dict[str, float],
    row_counts: dict[str, int],
) -> search.Trial:
    """Run and record pending trials, record the parent study run, and return the best trial."""
    start_time = datetime.now(UTC)

    def record_trials(trials: list[search.Trial]) -> None:
        registry.record(
            [
                Run(
                    study.experiment,
                    f"trial_{trial.number}",
                    asdict(trial.settings),
                    {"accuracy": trial.accuracy, **row_counts},
                    parent_run_id=study_id,
                    start_time=start_time,
                )
                for trial in trials
            ]
        )

    completed_trials, pending_trials = [], {}
    for number, tree_params in enumerate(
        search.sample_params(study.space, study.trials, study.seed)
    ):
        if f"trial_{number}" in accuracy_by_run:
            completed_trials.append(
                search.Trial(number, tree_params, accuracy_by_run[f"trial_{number}"])
            )
        else:
            pending_trials[number] = tree_params
    if pending_trials:
        completed_trials += search.Holdout(split_df, study.seed).run_trials(
            pending_trials, record_trials
        )
    best = search.best_trial(completed_trials)
    if registry.runs().filter(col("run_id") == study_id).isEmpty():
        params = {"trials": study.trials, "seed": study.seed, **asdict(study.space)}
        metrics = {"best_trial": best.number, "best_accuracy": best.accuracy}
        study_run = Run(
            study.experiment,
            "study",
            params,
            metrics,
            run_id=study_id,
            start_time=start_time,
        )
        registry.record([study_run])
    return best
