"""Validate labelled samples per delivery and train the classifier on those that pass."""

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricewright.functions.numbers import all_finite
from pricewright.models.classifier import MODEL_TYPE, classify, fit_classifier
from pricewright.models.registry import Registry, Run
from pricewright.models.trend import DEFAULT_SEED, score
from pricewright.operators.keyed import join_lookup
from pricewright.operators.quality import (
    PASSED,
    SAMPLE_QUALITY_RULES,
    QualityRules,
    QualityError,
    validate_groups,
)
from pricewright.operators.splits import IS_TEST, IS_TRAIN, random_split
from pricewright.schemas import INPUT_SCHEMAS, MEASUREMENTS
from pricewright.session import Scratch, materialize, run_concurrently
from pricewright.sources.store import Store, TableSpec

log = logging.getLogger(__name__)

SAMPLE_EXPERIMENT = "sample_classification"

VALIDATED_SAMPLES = TableSpec("validated_samples", INPUT_SCHEMAS["wine_samples"])
QUARANTINED_SAMPLES = TableSpec(
    "quarantined_samples", f"{INPUT_SCHEMAS['wine_samples']}, verdict string"
)
REFUSED_DELIVERIES = TableSpec(
    "refused_deliveries", "delivery_id bigint, samples bigint, verdict string"
)

_HAS_PASSED = f"verdict = '{PASSED}'"


@dataclass(frozen=True)
class TrainingReport:
    """The result of `train_classifier`. ``accuracy`` is None if there are no training rows."""

    model_type: str
    deliveries_passed: int
    deliveries_refused: int
    train_rows: int
    test_rows: int
    accuracy: float | None


def validate_deliveries(
    store: Store, samples: DataFrame, rules: QualityRules = SAMPLE_QUALITY_RULES
) -> DataFrame:
    """Overwrite the validated and quarantine tables, and return each delivery's verdict."""
    verdicts = materialize(validate_groups(samples, "delivery_id", rules))
    with_verdict = samples.join(
        verdicts.select("delivery_id", "verdict"), "delivery_id"
    )
    write_tasks = [
        partial(
            store.table(VALIDATED_SAMPLES).replace, with_verdict.filter(_HAS_PASSED)
        ),
        partial(
            store.table(QUARANTINED_SAMPLES).replace,
            with_verdict.filter(f"NOT {_HAS_PASSED}"),
        ),
    ]
    run_concurrently(store.spark, write_tasks)
    return verdicts


def mark_usable(samples: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add ``usable``: true if the sample's delivery passed and all its measurements are finite."""
    with_verdict = join_lookup(
        samples, verdicts.select("delivery_id", "verdict"), ["delivery_id"]
    )
    is_usable = expr(_HAS_PASSED) & all_finite(*MEASUREMENTS)
    return with_verdict.select(*samples.columns, is_usable.alias("usable"))


def train_classifier(
    registry: Registry,
    samples: DataFrame,
    rules: QualityRules = SAMPLE_QUALITY_RULES,
    test_share: float = 0.3,
    seed: int = DEFAULT_SEED,
    experiment: str = SAMPLE_EXPERIMENT,
) -> TrainingReport:
    """Validate and randomly split the samples, fit and save the model, and record test accuracy.

    Rejected deliveries are written to `REFUSED_DELIVERIES`. Raises `QualityError` if ``samples``
    is empty or is missing a required column.
    """
    run = Run(experiment, "classifier", {"model_type": MODEL_TYPE})
    with Scratch(samples.sparkSession) as scratch:
        verdicts, delivery_counts = scratch.keep_and_measure(
            validate_groups(samples, "delivery_id", rules),
            deliveries_passed=f"count_if({_HAS_PASSED})",
            deliveries_refused=f"count_if(NOT {_HAS_PASSED})",
        )
        if not any(delivery_counts.values()):
            raise QualityError("There are no samples.")
        registry.store.table(REFUSED_DELIVERIES).replace(
            verdicts.filter(f"NOT {_HAS_PASSED}")
        )
        log.info("Refused %(deliveries_refused)d deliveries.", delivery_counts)

        usable_samples = scratch.keep(mark_usable(samples, verdicts).filter("usable"))
        split_samples = random_split(usable_samples, ["sample_id"], test_share, seed)
        model = fit_classifier(split_samples.filter(IS_TRAIN))
        test_metrics = score(classify(model, split_samples.filter(IS_TEST)))
        train_rows = usable_samples.count() - test_metrics.rows
    model_path = registry.save_model(model) if model else None
    registry.record(
        [
            replace(
                run, metrics={"accuracy": test_metrics.accuracy}, model_path=model_path
            )
        ]
    )
    return TrainingReport(
        MODEL_TYPE,
        **delivery_counts,
        train_rows=train_rows,
        test_rows=test_metrics.rows,
        accuracy=test_metrics.accuracy,
    )
