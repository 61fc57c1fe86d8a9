"""Incrementally update features and predictions from a stream of bars.

Each micro-batch updates a feature table, recomputing each symbol from its earliest changed bar.
This handles out-of-order and duplicate bars regardless of batch boundaries, and readers see each
symbol's latest bars immediately. The table is the stream's only state. Micro-batches use the same
operator as the batch job, so a high-volume symbol is distributed across the cluster, which per-key
streaming state would not allow.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.dates import gap_exceeds
from pricewright.models.registry import Registry
from pricewright.models.trend import predict
from pricewright.operators.features import FEATURE_ROW_COLUMNS, is_feature_row
from pricewright.plans.feature_table import INDICATOR_SCHEMA, update_indicators
from pricewright.schemas import INPUT_SCHEMAS, column_names
from pricewright.sources.store import Partitioning, Store, TableSpec
from pricewright.streaming.feeds import Feed, start_stream

ALLOWED_LATENESS = timedelta(hours=24)

_PREDICTION_SCHEMA = "prediction int, prediction_meaning string"


@dataclass(frozen=True)
class FeatureStream:
    """A streaming job that writes feature rows to a table.

    Attributes:
        store: The store that holds the table and the checkpoint.
        name: The name of the table.
        experiment: If set, each row is scored by this experiment's latest candidate model.
        lateness: Rows received more than this long after their bar's open time are dropped.
        partition_days: Days per partition, fixed for the lifetime of the table. Each batch rewrites
            the partitions it affects, so this should be close to the time span of a batch.
    """

    store: Store
    name: str = "streamed_features"
    experiment: str | None = None
    lateness: timedelta = ALLOWED_LATENESS
    partition_days: int = 1

    @property
    def _spec(self) -> TableSpec:
        partitioning = Partitioning.by_days_of_time("open_time", self.partition_days)
        return TableSpec(
            self.name, f"{INDICATOR_SCHEMA}, {_PREDICTION_SCHEMA}", partitioning
        )

    def start(self, source: Feed) -> StreamingQuery:
        """Start or resume the stream. Fails if an experiment is set but has no model."""
        model = (
            self.experiment
            and Registry(self.store).load_candidate(self.experiment).model
        )

        def process_batch(batch_df: DataFrame, _: int) -> None:
            self.apply_batch(batch_df, model)

        return start_stream(
            self.store, self.name, source, INPUT_SCHEMAS["bars"], process_batch
        )

    def read(self) -> DataFrame:
        """Return the feature rows written so far, with predictions if scoring is enabled."""
        features_df = self.store.read(self._spec).filter(is_feature_row())
        return features_df.select(
            *FEATURE_ROW_COLUMNS, *column_names(_PREDICTION_SCHEMA)
        )

    def apply_batch(
        self, batch_df: DataFrame, model: PipelineModel | None = None
    ) -> None:
        """Idempotently merge the bar versions received within the allowed lateness."""

        def add_predictions(df: DataFrame) -> DataFrame:
            null_predictions = dict.fromkeys(
                column_names(_PREDICTION_SCHEMA), lit(None)
            )
            return predict(model, df) if model else df.withColumns(null_predictions)

        on_time_df = batch_df.filter(
            ~gap_exceeds("open_time", "received_at", self.lateness)
        )
        update_indicators(self.store.table(self._spec), on_time_df, add_predictions)
