"""Registry of training runs and their saved models."""

import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from pricewright.operators.runs import CANDIDATE_TAG_VALUE, CANDIDATE_TAG
from pricewright.schemas import INPUT_SCHEMAS
from pricewright.session import create_local_dataframe
from pricewright.sources.store import Store, TableSpec

RUNS = TableSpec(
    "runs",
    f"{INPUT_SCHEMAS['model_runs']}, "
    "params map<string,string>, metrics map<string,double>, tags map<string,string>",
)


class NoCandidateError(LookupError):
    """Raised when an experiment has no candidate model to serve."""


@dataclass(frozen=True)
class Run:
    """Metadata for a finished run."""

    experiment: str
    run_name: str
    params: Mapping[str, object] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    tags: Mapping[str, str] = field(default_factory=dict)
    model_path: str | None = None
    parent_run_id: str | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: datetime = field(default_factory=lambda: datetime.now(UTC))


@dataclass(frozen=True)
class Candidate:
    """A loaded model and the run that produced it."""

    run_id: str
    run_name: str
    model: PipelineModel


class Registry:
    """Manages a store's runs table. Each run is written once, in full, after its model is saved."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self._writing = threading.Lock()

    def runs(self) -> DataFrame:
        return self.store.read(RUNS)

    def save_model(self, model: PipelineModel) -> str:
        """Save a model to a unique path that any session can load from, and return the path."""
        path = self.store.path(f"models/{uuid.uuid4().hex}")
        model.save(path)
        return path

    def record(self, runs: Sequence[Run]) -> None:
        """Append runs, marking them as finished at the current time. Thread-safe within a job."""
        completion_fields = {"status": "FINISHED", "end_time": datetime.now(UTC)}
        records = [
            {
                **vars(run),
                **completion_fields,
                "params": {name: str(v) for name, v in run.params.items()},
            }
            for run in runs
        ]
        with self._writing:
            self.store.table(RUNS).append(
                create_local_dataframe(self.store.spark, records, RUNS.schema)
            )

    def record_table(self, runs_df: DataFrame) -> None:
        """Insert the runs whose ``run_id`` is not already in the table."""
        with self._writing:
            self.store.table(RUNS).insert_absent(runs_df, ["run_id"])

    def load_candidate(self, experiment: str) -> Candidate:
        """Load the model from the experiment's latest candidate run, regardless of accuracy."""
        latest_run = (
            self.runs()
            .filter(col("experiment") == experiment)
            .filter(col("tags")[CANDIDATE_TAG] == CANDIDATE_TAG_VALUE)
            .orderBy(desc("start_time"), "run_id")
            .select("run_id", "run_name", "model_path")
            .first()
        )
        if latest_run is None:
            raise NoCandidateError(
                f"No run of the experiment {experiment} is tagged {CANDIDATE_TAG_VALUE}."
            )
        if latest_run.model_path is None:
            raise NoCandidateError(
                f"The newest candidate, {latest_run.run_id}, has no saved model."
            )
        return Candidate(
            latest_run.run_id,
            latest_run.run_name,
            PipelineModel.load(latest_run.model_path),
        )
