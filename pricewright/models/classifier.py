"""The sample classifier: multinomial logistic regression on unscaled measurements."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    PCA,
    PCAModel,
    StringIndexerModel,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, count, get, lit, when

from pricewright.functions.numbers import all_finite
from pricewright.schemas import MEASUREMENTS
from pricewright.session import create_local_dataframe

MODEL_TYPE = "LogisticRegression"
MAX_ITERATIONS = 3000

_TOLERANCE = 1e-8

# Components with a smaller standard deviation are constant up to rounding error.
_VARIANCE_EPSILON = 1e-8


def fit_classifier(
    train_df: DataFrame,
    feature_cols: Sequence[str] = MEASUREMENTS,
    inverse_reg_strength: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
) -> PipelineModel | None:
    """Fit a classifier on the integer labels present in ``target``. Return None for empty input.

    The objective is the summed log loss plus the L2 penalty ``|w|^2 / (2 * inverse_reg_strength)``.
    MLlib minimises the mean loss instead, so the penalty is divided by the row count.

    Features are first rotated with PCA. This changes neither the loss nor the penalty, but without
    it the solver stalls before reaching the optimum on small or correlated datasets.
    """
    class_counts = dict(train_df.groupBy("target").count().collect())
    if not class_counts:
        return None
    labels = [str(label) for label in sorted(class_counts)]
    indexer = StringIndexerModel.from_labels(
        labels, inputCol="target", outputCol="_label"
    )
    assembler = VectorAssembler(
        inputCols=list(feature_cols), outputCol="_raw", handleInvalid="keep"
    )
    pca, slicer = _fit_pca_stages(
        assembler.transform(train_df), sum(class_counts.values())
    )
    regression = LogisticRegression(
        featuresCol="_inputs",
        labelCol="_label",
        probabilityCol="_probability",
        predictionCol="_index",
        family="multinomial",
        tol=_TOLERANCE,
        maxIter=max_iterations,
        regParam=1 / (inverse_reg_strength * sum(class_counts.values())),
        standardization=False,
    )
    return Pipeline(stages=[indexer, assembler, pca, slicer, regression]).fit(train_df)


def classify(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the most probable class as ``prediction``, and its ``probability``.

    Both are null for rows with a null or non-finite feature, and for all rows if ``model`` is None.
    """
    if model is None:
        return df.selectExpr(
            "*", "int(NULL) AS prediction", "double(NULL) AS probability"
        )
    indexer, assembler = model.stages[:2]
    is_complete = all_finite(*assembler.getInputCols())
    prediction = get(
        lit([int(label) for label in indexer.labels]), col("_index").cast("int")
    )
    scored_df = PipelineModel(model.stages[1:]).transform(df)
    return scored_df.select(
        *df.columns,
        when(is_complete, prediction).alias("prediction"),
        when(is_complete, array_max(vector_to_array(col("_probability")))).alias(
            "probability"
        ),
    )


def class_weights(model: PipelineModel | None, train_df: DataFrame) -> DataFrame:
    """Return the coefficient (``weight``) per class and ``term``, with training rows per class."""
    weights = []
    if model is not None:
        indexer, assembler, pca, slicer, regression = model.stages
        terms = [*assembler.getInputCols(), "intercept"]
        components = pca.pc.toArray()[:, slicer.getIndices()]
        coefficients = regression.coefficientMatrix.toArray() @ components.T
        intercepts = regression.interceptVector
        for index, label in enumerate(indexer.labels):
            # With a single class MLlib's intercept is infinite; any value predicts the same class.
            intercept = intercepts[index] if len(intercepts) > 1 else 0.0
            weights += [
                {"target": int(label), "term": term, "weight": weight}
                for term, weight in zip(
                    terms, [*coefficients[index], intercept], strict=True
                )
            ]
    schema = "target int, term string, weight double"
    weights_df = create_local_dataframe(train_df.sparkSession, weights, schema)
    class_counts_df = train_df.groupBy("target").agg(count("*").alias("class_rows"))
    return weights_df.join(class_counts_df, "target").select(
        "target", "term", "class_rows", "weight"
    )


def _fit_pca_stages(
    vectors_df: DataFrame, row_count: int
) -> tuple[PCAModel, VectorSlicer]:
    """Fit the stages that project ``_raw`` to ``_inputs`` and drop zero-variance components."""
    if row_count == 1:
        # Computing the covariance requires at least two rows.
        vectors_df = vectors_df.union(vectors_df)
    num_features = vectors_df.schema["_raw"].metadata["ml_attr"]["num_attrs"]
    pca = PCA(k=num_features, inputCol="_raw", outputCol="_rotated").fit(vectors_df)
    [(stddevs,)] = (
        pca.transform(vectors_df).select(Summarizer.std(col("_rotated"))).collect()
    )
    selected_indices = [
        i for i in range(num_features) if stddevs[i] > _VARIANCE_EPSILON
    ] or [0]
    return pca, VectorSlicer(
        inputCol="_rotated", outputCol="_inputs", indices=selected_indices
    )
