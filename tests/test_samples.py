"""Tests for data quality checks, the random train/test split and the sample classifier."""

import math

import numpy as np
import pytest

from pricewright.models.classifier import class_weights, classify, fit_classifier
from pricewright.models.registry import Registry
from pricewright.operators import quality, splits
from pricewright.plans import sample_training
from pricewright.queries import samples, samples_sql
from pricewright.schemas import MEASUREMENTS
from tests.support.snapshot import create_df, collect_rows

VALID_SAMPLE = dict.fromkeys(MEASUREMENTS, 12.0) | {
    "sample_id": 1,
    "delivery_id": 1,
    "target": 0,
}


class ReferenceClassifier:
    """L2-regularized multinomial logistic regression, solved to optimality by Newton's method."""

    def __init__(self, rows: list[dict]) -> None:
        self.rows = rows
        self.classes = sorted({row["target"] for row in rows})
        self.inputs = self.design(rows)
        self.truth = np.array(
            [[row["target"] == c for c in self.classes] for row in rows]
        )
        self.weights = np.zeros((len(self.classes), self.inputs.shape[1]))
        self.penalised = np.append(np.ones(len(MEASUREMENTS)), 0)
        for _ in range(50):
            probs = self.chances(self.inputs, self.weights)
            gradient = (
                probs - self.truth
            ).T @ self.inputs + self.weights * self.penalised
            jacobian = probs[:, :, None] * (
                np.eye(len(self.classes)) - probs[:, None, :]
            )
            hessian = np.einsum(
                "nab,ni,nj->aibj", jacobian, self.inputs, self.inputs, optimize=True
            )
            ridge = np.diag(np.tile(self.penalised + 1e-9, len(self.classes)))
            step = np.linalg.solve(
                hessian.reshape(ridge.shape) + ridge, gradient.ravel()
            )
            self.weights -= step.reshape(gradient.shape) / 2

    @staticmethod
    def design(rows: list[dict]) -> np.ndarray:
        return np.array([[*(row[name] for name in MEASUREMENTS), 1] for row in rows])

    @staticmethod
    def chances(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        logits = inputs @ weights.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def objective(self, weights: np.ndarray) -> float:
        loss = -np.log(self.chances(self.inputs, weights)[self.truth]).sum()
        return loss + (weights**2 * self.penalised).sum() / 2

    def predict(self, rows: list[dict]) -> np.ndarray:
        return np.take(
            self.classes, self.chances(self.design(rows), self.weights).argmax(axis=1)
        )


def is_complete(sample: dict) -> bool:
    return all(
        sample[name] is not None and math.isfinite(sample[name])
        for name in MEASUREMENTS
    )


@pytest.fixture(scope="module")
def passed(snapshot):
    validation_results = snapshot.sql(samples_sql.DELIVERY_VERDICTS)
    return {
        row["delivery_id"]: row["verdict"] == "passed" for row in validation_results
    }


@pytest.fixture(scope="module")
def optimum(snapshot, passed):
    rows = snapshot.table("wine_samples")
    return ReferenceClassifier(
        [row for row in rows if passed[row["delivery_id"]] and is_complete(row)]
    )


def assert_optimal(weight_rows: list[dict], reference: ReferenceClassifier) -> None:
    rows = {(row["target"], row["term"]): row for row in weight_rows}
    terms = (*MEASUREMENTS, "intercept")
    weights = np.array(
        [[rows[c, term]["weight"] for term in terms] for c in reference.classes]
    )
    assert len(rows) == weights.size
    assert reference.objective(weights) == pytest.approx(
        reference.objective(reference.weights), rel=1e-3
    )
    assert abs(weights[:, -1].sum()) < 1e-6
    assert [rows[c, "ash"]["class_rows"] for c in reference.classes] == [
        *reference.truth.sum(axis=0)
    ]


def test_fitted_weights_minimize_loss_within_tolerance(snapshot, optimum):
    assert_optimal(snapshot.run(samples.fit_logistic_weights), optimum)


def test_fit_converges_with_fewer_rows_than_features(spark, optimum):
    small_df = create_df(spark, "wine_samples", optimum.rows[:6]).coalesce(1)
    assert_optimal(
        collect_rows(class_weights(fit_classifier(small_df), small_df)),
        ReferenceClassifier(optimum.rows[:6]),
    )


def test_saved_classifier_matches_reference_predictions(snapshot, optimum):
    results_by_id = {
        row["sample_id"]: row for row in snapshot.run(samples.classify_samples)
    }
    rows = snapshot.table("wine_samples")
    train_ids = {row["sample_id"] for row in optimum.rows}
    for row in rows:
        result = results_by_id[row["sample_id"]]
        assert result["target"] == row["target"]
        assert result["used_in_fit"] == (row["sample_id"] in train_ids)
        assert (
            (result["prediction"] is None)
            == (result["probability"] is None)
            != is_complete(row)
        )
    complete_rows = list(filter(is_complete, rows))
    predictions = [
        results_by_id[row["sample_id"]]["prediction"] for row in complete_rows
    ]
    assert np.mean(optimum.predict(complete_rows) == predictions) >= 0.97


def test_training_report(snapshot, passed, optimum):
    [report] = snapshot.run(samples.train_validated_classifier)
    test_count = -(-3 * len(optimum.rows) // 10)
    reference_accuracy = np.mean(
        optimum.predict(optimum.rows) == [row["target"] for row in optimum.rows]
    )
    assert report == {
        "model_type": "LogisticRegression",
        "deliveries_passed": sum(passed.values()),
        "deliveries_refused": len(passed) - sum(passed.values()),
        "train_rows": len(optimum.rows) - test_count,
        "test_rows": test_count,
        "accuracy": pytest.approx(reference_accuracy, abs=1.2 / math.sqrt(test_count)),
    }


def test_random_split_is_uniform_across_classes_and_id_ranges(snapshot):
    rows = sorted(snapshot.run(samples.random_split), key=lambda row: row["sample_id"])
    is_test = np.array([row["split"] == "test" for row in rows])
    assert is_test.sum() == -(-3 * len(snapshot.table("wine_samples")) // 10)
    is_test_by_class = [
        is_test[[row["target"] == label for row in rows]] for label in range(3)
    ]
    for group in (*is_test_by_class, *np.array_split(is_test, 10)):
        assert abs(group.mean() - 0.3) <= 2.5 / math.sqrt(len(group))


def test_random_split_depends_only_on_seed_and_ids(spark):
    def get_test_set(df, **options):
        return set(
            splits.random_split(df, ["id"], **options).filter(splits.IS_TEST).collect()
        )

    ids_df = spark.range(178)
    assert len(get_test_set(ids_df)) == 54
    assert (
        get_test_set(ids_df)
        == get_test_set(ids_df.repartition(3))
        != get_test_set(ids_df, seed=7)
    )
    test_sizes = {
        count: len(get_test_set(spark.range(count), test_share=0.1))
        for count in (0, 1, 30, 90_001)
    }
    assert test_sizes == {0: 0, 1: 1, 30: 3, 90_001: 9_001}


@pytest.mark.parametrize(
    ("rows", "without", "failure"),
    [
        ([], [], "not_empty"),
        (
            [VALID_SAMPLE],
            ["alcohol"],
            r"column_exists\(alcohol\).*no_missing\(alcohol\).*min_above",
        ),
        (
            [VALID_SAMPLE, VALID_SAMPLE | {"ash": math.nan}],
            [],
            r"no_missing\(ash\) observed 1",
        ),
        ([VALID_SAMPLE | {"alcohol": 10.0}], [], r"min_above\(alcohol\)"),
        ([VALID_SAMPLE | {"magnesium": 200.0}], [], r"max_below\(magnesium\)"),
    ],
)
def test_quality_error_lists_failed_checks(spark, rows, without, failure):
    with pytest.raises(quality.QualityError, match=failure):
        quality.enforce_quality_rules(
            create_df(spark, "wine_samples", rows).drop(*without)
        )


def test_quality_rules_are_configurable(spark):
    df = create_df(spark, "wine_samples", [VALID_SAMPLE | {"alcohol": None}])
    assert (
        quality.enforce_quality_rules(
            df, quality.QualityRules(("hue",), {"hue": 11}, {"proline": 13})
        )
        is df
    )


def test_deliveries_are_routed_to_validated_or_quarantine_table(spark, store):
    invalid_samples = [
        VALID_SAMPLE | {"sample_id": n, "delivery_id": 2, "alcohol": 4.0 * n}
        for n in (2, 3)
    ]
    sample_training.validate_deliveries(
        store, create_df(spark, "wine_samples", [VALID_SAMPLE, *invalid_samples])
    )
    assert collect_rows(store.read(sample_training.VALIDATED_SAMPLES)) == [VALID_SAMPLE]
    quarantined = collect_rows(
        store.read(sample_training.QUARANTINED_SAMPLES).sort("sample_id")
    )
    assert quarantined == [
        sample | {"verdict": "alcohol_low"} for sample in invalid_samples
    ]


def test_training_without_valid_samples(spark, store):
    registry = Registry(store)
    rejected_df = create_df(spark, "wine_samples", [VALID_SAMPLE | {"target": None}])
    for invalid_df in (rejected_df.limit(0), rejected_df.drop("ash")):
        with pytest.raises(quality.QualityError):
            sample_training.train_classifier(registry, invalid_df)

    report = sample_training.train_classifier(registry, rejected_df)

    assert (report.deliveries_refused, report.train_rows, report.accuracy) == (
        1,
        0,
        None,
    )
    assert (
        store.read(sample_training.REFUSED_DELIVERIES).first().verdict
        == "missing_values"
    )
    assert registry.runs().first().params == {"model_type": "LogisticRegression"}


@pytest.mark.parametrize("labels", [[7], [-1, -1, 2, 2]])
def test_classifier_supports_arbitrary_integer_labels(spark, labels):
    df = create_df(spark, "hue double, target int", zip([0.0, 1.0, 8.0, 9.0], labels))
    model = fit_classifier(df, ["hue"])
    assert [row.prediction for row in classify(model, df).collect()] == labels
    assert all(math.isfinite(row.weight) for row in class_weights(model, df).collect())
