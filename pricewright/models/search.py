"""Hyperparameter search for boosted trees, scored by holdout accuracy.

A fit scans its data once per level of each tree, so the number of passes drives the search cost.
Trials that differ only in tree count therefore share one fit, and large inputs are aggregated by
feature bin once and reused across fits.
"""

import math
import random
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from pricewright.models.cells import (
    WEIGHT_COLUMN,
    count_by_bins,
    fit_quantile_bins,
    should_aggregate,
)
from pricewright.models.trend import (
    DEFAULT_SEED,
    TreeParams,
    truncate_ensemble,
    fit_trend_model,
    predict,
    score,
)
from pricewright.operators.features import FEATURES
from pricewright.operators.splits import IS_TEST, IS_TRAIN
from pricewright.session import materialize, run_concurrently

# Each running MLlib fit keeps its own binned copy of the training rows.
MAX_PARALLEL_FITS = 5
TRIALS_PER_FIT = 3

# Used by `suggest_params`: the fraction of trials considered good, the number of candidates
# evaluated per suggestion, and the kernel bandwidth as a fraction of each parameter's range.
_GOOD_TRIAL_FRACTION = 0.25
_NUM_CANDIDATES = 24
_BANDWIDTH = 0.2


@dataclass(frozen=True)
class SearchSpace:
    """Inclusive lower and upper bounds for each tuned `TreeParams` field."""

    n_estimators: tuple[int, int] = (100, 1000)
    max_depth: tuple[int, int] = (3, 10)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    subsample: tuple[float, float] = (0.6, 1.0)
    colsample_bytree: tuple[float, float] = (0.6, 1.0)

    def random_settings(self, rng: random.Random) -> TreeParams:
        return self.settings_at([rng.random() for _ in asdict(self)])

    def settings_at(self, point: Sequence[float]) -> TreeParams:
        """Map a point in the unit hypercube to hyperparameter values."""
        values = {}
        for (name, (low, high)), fraction in zip(
            asdict(self).items(), point, strict=True
        ):
            if TreeParams.__annotations__[name] is int:
                values[name] = min(low + int(fraction * (high - low + 1)), high)
            else:
                values[name] = min(low + fraction * (high - low), high)
        return TreeParams(**values)

    def point_of(self, params: TreeParams) -> list[float]:
        ranges = asdict(self).items()
        return [
            (getattr(params, name) - low) / (high - low or 1)
            for name, (low, high) in ranges
        ]


FULL_SPACE = SearchSpace()


@dataclass(frozen=True)
class Trial:
    """A set of hyperparameters with its holdout accuracy and fitted tree count."""

    number: int
    settings: TreeParams
    accuracy: float
    trees: int | None = None


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the most accurate trial, breaking ties by lowest trial number."""
    return max(trials, key=lambda trial: (trial.accuracy, -trial.number))


def sample_params(
    space: SearchSpace, num_trials: int, seed: int = DEFAULT_SEED
) -> list[TreeParams]:
    """Draw hyperparameters by Latin hypercube sampling. Deterministic for a given seed.

    Each range is divided into one stratum per fit. Tree counts are sampled on a log scale and
    paired inversely with depth, since deeper models need fewer trees. The other trials sharing
    a fit truncate it at random tree counts.
    """
    rng = random.Random(seed)
    num_fits = math.ceil(num_trials / TRIALS_PER_FIT)
    strata = [
        range(num_fits)[::-1],
        range(num_fits),
        *(rng.sample(range(num_fits), num_fits) for _ in range(3)),
    ]
    (min_trees, max_trees), samples = space.n_estimators, []
    for fit_strata in zip(*strata, strict=True):
        point = [(stratum + rng.random()) / num_fits for stratum in fit_strata]
        num_trees = round(min_trees * (max_trees / min_trees) ** point[0])
        cutoffs = rng.sample(
            range(min_trees, num_trees), min(TRIALS_PER_FIT - 1, num_trees - min_trees)
        )
        samples += [
            replace(space.settings_at(point), n_estimators=n)
            for n in (*sorted(cutoffs), num_trees)
        ]
    return samples[:num_trials] + [
        space.random_settings(rng) for _ in range(num_trials - len(samples))
    ]


def suggest_params(
    space: SearchSpace, trials: Sequence[Trial], rng: random.Random
) -> TreeParams:
    """Suggest hyperparameters close to the best trials so far and far from the rest.

    This is the Parzen estimator search of Bergstra et al., "Algorithms for Hyper-Parameter
    Optimization" (2011).
    """
    if len(trials) < 2:
        return space.random_settings(rng)
    ranked_trials = sorted(trials, key=lambda trial: (-trial.accuracy, trial.number))
    points = [space.point_of(trial.settings) for trial in ranked_trials]
    num_good = math.ceil(_GOOD_TRIAL_FRACTION * len(points))
    good_points = points[:num_good]
    bad_points = points[num_good:]

    def density(point: Sequence[float], samples: Sequence[Sequence[float]]) -> float:
        return sum(
            math.exp(-0.5 * (math.dist(point, sample) / _BANDWIDTH) ** 2)
            for sample in samples
        )

    candidates = [
        [
            min(max(rng.gauss(coord, _BANDWIDTH), 0), 1)
            for coord in rng.choice(good_points)
        ]
        for _ in range(_NUM_CANDIDATES)
    ]
    # The smoothing constant stops distant regions from scoring highest just for being unexplored.
    return space.settings_at(
        max(
            candidates,
            key=lambda p: density(p, good_points) / (density(p, bad_points) + 0.1),
        )
    )


class Holdout:
    """Runs concurrent trials on a materialized DataFrame with a ``split`` column.

    With ``stop_early``, a trial's tree count is an upper bound: training stops as soon as a tree
    increases the loss on the test set.
    """

    def __init__(
        self, split_df: DataFrame, seed: int = DEFAULT_SEED, stop_early: bool = False
    ) -> None:
        self._rows = split_df
        self._seed = seed
        self._stop_early = stop_early
        self._inputs: dict[int, tuple[DataFrame, Sequence[str], str | None]] = {}

    def run_trials(
        self,
        trial_params: Mapping[int, TreeParams],
        on_scored: Callable[[list[Trial]], None] = lambda trials: None,
    ) -> list[Trial]:
        """Fit each numbered trial on the training set and score it on the test set.

        ``on_scored`` is called as soon as a fit's trials are scored, possibly from several threads.
        """
        trials_by_fit = defaultdict(list)
        for number, params in trial_params.items():
            trials_by_fit[replace(params, n_estimators=0)].append(number)
            if params.max_bins not in self._inputs:
                self._inputs[params.max_bins] = self._prepare(params.max_bins)

        def get_longest_fit(trial_numbers: list[int]) -> TreeParams:
            return max(
                (trial_params[number] for number in trial_numbers),
                key=lambda p: p.passes,
            )

        def fit_and_score(trial_numbers: list[int]) -> list[Trial]:
            params = get_longest_fit(trial_numbers)
            trials = []
            df, feature_cols, weight_col = self._inputs[params.max_bins]
            train_df = df.filter(IS_TRAIN)
            test_df = df.filter(IS_TEST)
            validation_df = test_df if self._stop_early else None
            full_model = fit_trend_model(
                train_df, params, feature_cols, self._seed, validation_df, weight_col
            )
            for number in trial_numbers:
                model = truncate_ensemble(full_model, trial_params[number].n_estimators)
                accuracy = score(predict(model, test_df), weight_col).accuracy
                ensemble = model.stages[-1]
                trials.append(
                    Trial(number, trial_params[number], accuracy, ensemble.getNumTrees)
                )
            on_scored(trials)
            return trials

        # Schedule the longest fits first to avoid stragglers.
        fits = sorted(
            trials_by_fit.values(), key=lambda numbers: -get_longest_fit(numbers).passes
        )
        results = run_concurrently(
            self._rows.sparkSession,
            [partial(fit_and_score, f) for f in fits],
            MAX_PARALLEL_FITS,
        )
        return sorted(
            (trial for trials in results for trial in trials), key=lambda t: t.number
        )

    def _prepare(self, max_bins: int) -> tuple[DataFrame, Sequence[str], str | None]:
        """Return raw or binned data, features and weight column. Fit bins on training rows only."""
        if not should_aggregate(self._rows.filter(IS_TRAIN)):
            return self._rows, FEATURES, None
        bins = fit_quantile_bins(
            self._rows.filter(IS_TRAIN), FEATURES, max_bins, self._seed
        )
        return (
            materialize(count_by_bins(self._rows, bins, "split")),
            bins.getOutputCols(),
            WEIGHT_COLUMN,
        )


def adaptive_search(
    holdout: Holdout,
    space: SearchSpace = FULL_SPACE,
    waves: int = 3,
    trials_per_wave: int = 5,
    seed: int = DEFAULT_SEED,
) -> list[list[Trial]]:
    """Run ``waves`` batches of trials, choosing each batch from the accuracy of earlier trials."""
    rng, results = random.Random(seed), []
    for _ in range(waves):
        history = [trial for wave in results for trial in wave]
        trial_numbers = range(len(history), len(history) + trials_per_wave)
        results.append(
            holdout.run_trials(
                {n: suggest_params(space, history, rng) for n in trial_numbers}
            )
        )
    return results
