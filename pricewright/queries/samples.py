"""Queries for labelled samples: data quality checks, train/test split and classification."""

from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pricewright.models.classifier import class_weights, classify, fit_classifier
from pricewright.models.registry import Registry
from pricewright.operators import quality, splits
from pricewright.plans import sample_training
from pricewright.queries.snapshot import create_store
from pricewright.session import create_local_dataframe, materialize
from pricewright.sources.inputs import load


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each data quality rule on the full table and report the observed values."""
    return quality.build_quality_report(load(spark, data_dir, "wine_samples"))


def gate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split deliveries into validated and quarantined sets and return each validation result."""
    return sample_training.validate_deliveries(
        create_store(spark), load(spark, data_dir, "wine_samples")
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign samples to a reproducible train/test split that holds out exactly 30%."""
    samples_df = load(spark, data_dir, "wine_samples").select("sample_id", "target")
    return splits.random_split(samples_df, ["sample_id"])


def train_validated_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on validated deliveries, log the run and return the report."""
    samples_df = load(spark, data_dir, "wine_samples")
    report = sample_training.train_classifier(Registry(create_store(spark)), samples_df)
    schema = (
        "model_type string, deliveries_passed bigint, deliveries_refused bigint, "
        "train_rows bigint, test_rows bigint, accuracy double"
    )
    return create_local_dataframe(spark, [asdict(report)], schema)


def fit_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on all usable samples and return its weights."""
    usable_df = _load_flagged_samples(spark, data_dir).filter("usable")
    return class_weights(fit_classifier(usable_df), usable_df)


def classify_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all samples with the saved classifier, including those excluded from training."""
    samples_df = _load_flagged_samples(spark, data_dir)
    fitted_model = fit_classifier(samples_df.filter("usable"))
    loaded_model = fitted_model and PipelineModel.load(
        Registry(create_store(spark)).save_model(fitted_model)
    )
    return classify(loaded_model, samples_df).selectExpr(
        "sample_id", "target", "usable AS used_in_fit", "prediction", "probability"
    )


def _load_flagged_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    samples_df = load(spark, data_dir, "wine_samples")
    validation_results_df = quality.validate_groups(samples_df, "delivery_id")
    return materialize(sample_training.mark_usable(samples_df, validation_results_df))
