"""Toxicity scoring with Kneser-Ney language models trained on toxic and non-toxic text.

A text's raw score is its per-word log-likelihood ratio under the two models. A logistic calibration
curve, fitted on held-out rows, converts that ratio to a probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    coalesce,
    col,
    exp,
    lit,
    min_by,
    octet_length,
    pmod,
    xxhash64,
)

from pricewright.llm.arrays import slice_batches
from pricewright.llm.frames import broadcast_if_small, text_or_empty
from pricewright.llm.kneser_ney import ClassModels, fit_class_models, logistic
from pricewright.llm.words import ngrams, split_words
from pricewright.session import Scratch

DEFAULT_THRESHOLD = 0.3

# Pseudocount added to each text's word count, so one word cannot dominate a short text's score.
_NEUTRAL_WORDS = 20
_FOLDS = 4
_SHINGLE_WORDS = 5
# Scale of the asinh transform in nats per word. Larger ratios are compressed logarithmically.
_EVIDENCE_UNIT = 0.01
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """The two broadcast language models and the fitted calibration coefficients."""

    tables: Broadcast
    intercept: float
    slope: float

    def score(self, text: str | Column) -> Column:
        """Return the probability that the full text is toxic, or 0 if it is null or has no words."""
        margin = self.intercept + self.slope * _log_likelihood_ratio(self.tables, text)
        return coalesce(1 / (1 + exp(-margin)), lit(0.0))


def fit_toxicity(
    docs_df: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows_per_class: int = 50_000,
    max_bytes_per_class: int = 24 << 20,
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as toxic (1) or non-toxic (0).

    Each class is sampled by taking its distinct texts with the smallest hashes, up to
    ``max_rows_per_class`` and ``max_bytes_per_class``, which bounds the model size. Calibration
    weights each example by its inverse sampling rate to preserve the true class proportions.

    Rows with a null id or label are dropped, and an id with conflicting labels is treated as toxic.
    Exact duplicates and most near-duplicates count once. If either class has no examples, all texts
    with words get the same score: near 1 if there were only toxic examples, otherwise near 0. Other
    columns are ignored.
    """
    spark = docs_df.sparkSession
    is_toxic = F.max(col(label_column).cast("boolean")).alias("marked")
    id_labels_df = labels.groupBy(col(id_column).alias("id")).agg(is_toxic).dropna()
    texts_df = docs_df.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    texts_df = texts_df.withColumns(
        {"hash": xxhash64("text"), "bytes": octet_length("text")}
    )

    with Scratch(spark) as scratch:
        labelled_df = texts_df.drop("text").join(id_labels_df, "id")
        labelled_df = labelled_df.groupBy("hash", "bytes").agg(
            F.max("marked").alias("marked")
        )
        labelled_df = scratch.keep(labelled_df)
        sampled_df, sampling_rates = _sample_by_hash(
            labelled_df, max_rows_per_class, max_bytes_per_class
        )
        examples_df = texts_df.join(broadcast_if_small(sampled_df), ["hash", "bytes"])
        examples_df = scratch.keep(_deduplicate_by_min_shingle(examples_df))

        def fit_and_broadcast(train_df: DataFrame) -> Broadcast:
            return spark.sparkContext.broadcast(tuple(fit_class_models(train_df)))

        is_holdout = pmod("family", lit(_FOLDS)) == 0
        fold_tables = fit_and_broadcast(examples_df.filter(~is_holdout))
        holdout_df = examples_df.filter(is_holdout).select(
            _log_likelihood_ratio(fold_tables, "text").alias("x"), "marked"
        )
        calibration = _fit_calibration_curve(
            holdout_df.toArrow().drop_null(), sampling_rates
        )
        fold_tables.destroy()
        tables = fit_and_broadcast(examples_df)
        if calibration is None:
            train_scores = examples_df.select(
                _log_likelihood_ratio(tables, "text").alias("x"), "marked"
            ).toArrow()
            train_scores = train_scores.drop_null()
            constant_calibration = (
                10.0 if any(train_scores["marked"].to_pylist()) else -10.0
            ), 0.0
            calibration = (
                _fit_calibration_curve(train_scores, sampling_rates)
                or constant_calibration
            )
        return ToxicityModel(tables, *calibration)


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``score`` and ``predicted`` label (1 at or above ``threshold``, else 0).

    Rows are scored independently on their full text, so ids may be null or duplicated. A text that
    is null or has no words scores 0. Empty input produces no rows, and other columns are ignored.
    """
    scores_df = docs_df.select(
        col(id_column).alias("id"), model.score(text_column).alias("score")
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select(col("id").alias(id_column), "score", predicted)


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs_df.filter(model.score(text_column) < threshold)


def _sample_by_hash(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return a size-limited sample of each class and the per-class sampling rates."""
    class_counts = dict(labelled_df.groupBy("marked").count().collect())
    in_sample, sampling_rates = lit(False), {}
    for label, class_count in class_counts.items():
        is_eligible = (col("marked") == label) & (col("bytes") <= max_bytes)
        candidates = (
            labelled_df.filter(is_eligible)
            .orderBy("hash")
            .limit(max_rows)
            .toArrow()
            .sort_by("hash")
        )
        hashes = candidates["hash"].to_numpy()[
            np.cumsum(candidates["bytes"].to_numpy()) <= max_bytes
        ]
        sampling_rates[label] = len(hashes) / class_count
        if len(hashes):
            in_sample |= is_eligible & (col("hash") <= int(hashes[-1]))
    return labelled_df.filter(in_sample), sampling_rates


def _deduplicate_by_min_shingle(examples_df: DataFrame) -> DataFrame:
    """Keep one text per class and minimum shingle hash, so near-duplicates do not skew word counts."""

    @arrow_udf("bigint")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        min_hashes = []
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            shingles = ngrams(
                split_words(batch["text"]), _SHINGLE_WORDS, keep_short=True
            )
            min_hashes += (
                shingles.of(i).min(initial=2**64 - 1) >> 1
                for i in range(batch.num_rows)
            )
        return pa.array(min_hashes, pa.int64())

    duplicate_groups = examples_df.withColumn(
        "family", min_shingle_hash("text")
    ).groupBy("family", "marked")
    return duplicate_groups.agg(min_by("text", "hash").alias("text"))


def _log_likelihood_ratio(tables: Broadcast, text: str | Column) -> Column:
    """Return the asinh-scaled per-word log-likelihood ratio (toxic vs. non-toxic); null if no words."""

    @arrow_udf("double")
    def log_likelihood_ratio(texts: pa.Array) -> pa.Array:
        models = ClassModels(*tables.value)
        ratios = [pa.array([], pa.float64())]
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            non_toxic_ll, toxic_ll, num_words = models.log_likelihoods(batch["text"])
            ratios.append(
                pa.array(
                    (toxic_ll - non_toxic_ll) / (num_words + _NEUTRAL_WORDS),
                    mask=num_words == 0,
                )
            )
        return pa.concat_arrays(ratios)

    return asinh(log_likelihood_ratio(text_or_empty(text)) / _EVIDENCE_UNIT)


def _fit_calibration_curve(
    scores: pa.Table, sampling_rates: dict[bool, float]
) -> tuple[float, float] | None:
    """Fit a logistic regression of ``marked`` on ``x`` using Newton's method.

    Each row is weighted by its class's inverse sampling rate. Returns None if a class is missing.
    """
    labels = scores["marked"].to_numpy().astype(float)
    if len(np.unique(labels)) < 2:
        return None
    features = np.column_stack([np.ones(len(labels)), scores["x"].to_numpy()])
    sample_weights = 1 / np.where(labels, sampling_rates[True], sampling_rates[False])
    sample_weights /= sample_weights.mean()
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = logistic(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probs - labels))
            + _L2_PENALTY * coefficients
        )
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
