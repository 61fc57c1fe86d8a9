"""Experiment tracking queries for run records, best trials and production candidates."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.models.registry import Registry
from pricewright.operators import runs
from pricewright.queries.snapshot import create_store
from pricewright.sources.inputs import load


def record_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one record per run and return the stored records flattened to one row per entry."""
    registry = Registry(create_store(spark))
    registry.record_table(
        runs.build_run_records(*_load_tracking_tables(spark, data_dir))
    )
    return runs.flatten_records(registry.runs())


def latest_candidate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's latest production candidate, which is the run to serve."""
    return runs.get_latest_candidates(*_load_tracking_tables(spark, data_dir))


def best_trial_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tuning study's most accurate trial and its hyperparameters for refitting."""
    return runs.get_best_trials(*_load_tracking_tables(spark, data_dir))


def compare_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate's accuracy with its predecessor's and rank it in its experiment."""
    return runs.compare_candidates(*_load_tracking_tables(spark, data_dir))


def candidate_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the latest candidate for its symbol as of the time it was received."""
    requests_df = load(spark, data_dir, "score_requests")
    return runs.join_candidates_as_of_request(
        requests_df, *_load_tracking_tables(spark, data_dir)
    )


def _load_tracking_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "model_runs"), load(spark, data_dir, "run_entries")
