"""The trend model: gradient-boosted trees that predict whether the next value is higher.

Training uses MLlib at every input size, so the data stays on the executors. Models are standard
pipelines that select features by name, so column order does not matter at inference time.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from pricewright.functions.numbers import all_finite
from pricewright.models.cells import (
    WEIGHT_COLUMN,
    count_by_bins,
    fit_quantile_bins,
    should_aggregate,
)
from pricewright.operators.features import FEATURES
from pricewright.session import Scratch, get_shared_folder

DEFAULT_SEED = 42

# Below this many weighted rows per task, scheduling overhead outweighs the processing time.
CELLS_PER_TASK = 64_000

# Response labels for predictions of 1 and 0.
TREND_UP, TREND_DOWN = "Trend Up", "Trend Down"


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for a boosted ensemble. The defaults give a small model that is quick to fit.

    Attributes:
        n_estimators: The number of trees.
        max_depth: The maximum depth of each tree.
        learning_rate: The shrinkage applied to each tree's contribution.
        subsample: The fraction of rows sampled for each tree.
        colsample_bytree: The fraction of features sampled per tree (per node in MLlib).
        max_bins: The maximum number of bins per feature.
    """

    n_estimators: int = 10
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    max_bins: int = 32

    @property
    def passes(self) -> int:
        """The number of passes over the training data: one per level of each tree."""
        return self.n_estimators * self.max_depth


QUICK_PARAMS = TreeParams()


def fit_trend_model(
    rows: DataFrame,
    params: TreeParams = QUICK_PARAMS,
    features: Sequence[str] = FEATURES,
    seed: int = DEFAULT_SEED,
    validation_df: DataFrame | None = None,
    weight: str | None = None,
) -> PipelineModel:
    """Fit boosted trees with logistic loss to ``target``, using all of ``rows``.

    With ``validation_df``, training stops before the first tree that increases validation loss.
    ``weight`` names a column of row counts; each weighted row is subsampled as a unit.
    Large unweighted inputs are aggregated by bin, and binning becomes the first pipeline stage.
    """
    if rows.isEmpty():
        raise NoTrainingRowsError("No series is long enough to give a row to train on.")
    if not weight and should_aggregate(rows):
        bins = fit_quantile_bins(rows, features, params.max_bins, seed)
        with Scratch(rows.sparkSession) as scratch:
            binned_df = scratch.keep(count_by_bins(rows, bins))
            binned_val_df = (
                None
                if validation_df is None
                else scratch.keep(count_by_bins(validation_df, bins))
            )
            model = fit_trend_model(
                binned_df,
                params,
                bins.getOutputCols(),
                seed,
                binned_val_df,
                WEIGHT_COLUMN,
            )
        return PipelineModel([bins, *model.stages])
    # MLlib only truncates the lineage of a long fit if a checkpoint directory is set.
    get_shared_folder(rows.sparkSession)
    assembler = VectorAssembler(
        inputCols=list(features), outputCol="_inputs", handleInvalid="keep"
    )
    gbt = GBTClassifier(
        featuresCol="_inputs",
        labelCol="target",
        predictionCol="",
        maxIter=params.n_estimators,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        stepSize=params.learning_rate,
        subsamplingRate=params.subsample,
        featureSubsetStrategy=str(float(params.colsample_bytree)),
        seed=seed,
    )
    gbt.setProbabilityCol("_probability").setRawPredictionCol("")
    columns = [*features, "target"]
    if weight:
        columns.append(weight)
        gbt.setWeightCol(weight)
    input_df = rows.select(*columns, lit(False).alias("_watched"))
    if validation_df is not None:
        input_df = input_df.union(validation_df.select(*columns, lit(True)))
        gbt.setParams(validationIndicatorCol="_watched", validationTol=0.0)
    # Rebalance to avoid skew: every pass runs one task per partition and waits for the slowest.
    balanced_df = input_df.hint("rebalance", *features)
    if weight:
        balanced_df = input_df.repartition(
            math.ceil(input_df.count() / CELLS_PER_TASK), *features
        )
    balanced_df = balanced_df.sortWithinPartitions(*input_df.columns)
    return PipelineModel([assembler, gbt.fit(assembler.transform(balanced_df))])


def truncate_ensemble(model: PipelineModel, count: int) -> PipelineModel:
    """Truncate the model to its first ``count`` trees, equivalent to fitting fewer iterations."""
    *feature_stages, ensemble = model.stages
    if count >= ensemble.getNumTrees:
        return model
    # MLlib only exposes the ensemble constructor in Java and Scala.
    jvm = SparkSession.active()._jvm
    java_model = ensemble._java_obj
    trees_and_weights = java_model.trees()[:count], java_model.treeWeights()[:count]
    truncated = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        java_model.uid(), *trees_and_weights
    )
    return PipelineModel(
        [*feature_stages, ensemble._copyValues(GBTClassificationModel(truncated))]
    )


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``up_probability``, ``prediction`` and ``prediction_meaning``.

    All three are null for rows with a null or non-finite feature.
    """
    is_complete = all_finite(*model.stages[0].getInputCols())
    return (
        model.transform(rows)
        .withColumn(
            "up_probability", when(is_complete, vector_to_array("_probability")[1])
        )
        .selectExpr(
            *rows.columns,
            "up_probability",
            "int(up_probability > 0.5) AS prediction",
            f"decode(prediction, 1, '{TREND_UP}', 0, '{TREND_DOWN}') AS prediction_meaning",
        )
    )


def score(predictions: DataFrame, weight: str | None = None) -> Row:
    """Return the number of ``rows`` and the ``accuracy``, which is null if no row can be scored.

    ``weight`` names a column of row counts for pre-aggregated input.
    """
    count = col(weight) if weight else lit(1)
    is_correct = expr("int(prediction = target)")
    return predictions.agg(
        coalesce(F.sum(count), lit(0)).alias("rows"),
        (F.sum(count * is_correct) / F.sum(when(is_correct.isNotNull(), count))).alias(
            "accuracy"
        ),
    ).collect()[0]
