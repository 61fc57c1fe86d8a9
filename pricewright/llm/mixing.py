"""Weighted source mixing by capped water-filling, using only built-in Spark functions.

The word budget is allocated by weight. A source whose allocation would exceed ``max_epochs`` epochs
is capped, and the excess is redistributed to the others by weight until no source exceeds its cap.
Each document is then included once per full epoch of its source, and once more if seeded sampling
selects it for the fractional epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricewright.operators.keyed import join_lookup
from pricewright.session import Scratch, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A document is large if its word count exceeds this multiple of the mean for its source.
_LARGE_DOC_FACTOR = 2

type Weights = DataFrame | Mapping[str | None, float]


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a mix. ``budget`` is a multiple of the corpus word count."""

    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("The budget and the number of epochs cannot be negative.")


def plan_mix(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's id, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    Sizes are word counts. ``weights`` maps sources to weights, or is a DataFrame with ``source``
    and ``weight`` columns. Documents are never split, and a source's sampled word count is within
    half a document of its target. If every source is capped, the mix stays below its budget.

    Null is treated as a regular source. A source with no positive weight or no words gets no
    copies. A null or empty text has size 0. Rows with the same id and text are counted separately
    but share one random draw. Ids may be null, empty input produces empty output, and other columns
    are ignored.
    """
    doc_sizes = materialize(
        _with_word_counts(docs, col(config.id_column).alias("id"), config)
    )
    return _with_copy_counts(
        doc_sizes, _compute_quotas(doc_sizes, weights, config)
    ).select(
        col("id").alias(config.id_column),
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
        col("source").alias(config.source_column),
    )


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its copy count from `plan_mix`."""
    doc_sizes = _with_word_counts(docs, struct("*").alias("row"), config)
    with Scratch(docs.sparkSession) as scratch:
        quotas = _compute_quotas(scratch.keep(doc_sizes.drop("row")), weights, config)
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return _with_copy_counts(doc_sizes, quotas).select("row", repeats).select("row.*")


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], column: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    order = asc_nulls_last("source")
    sources = (
        docs.select(col(column).alias("source")).distinct().repartitionByRange(order)
    )
    sources = materialize(sources.withColumn("range", spark_partition_id()))
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        sources.groupBy("range").count().select("range", offset.alias("before"))
    )
    source_index = (
        col("before")
        + row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = lit([float(w) for w in cycle])[(source_index % len(cycle)).cast("int")]
    return sources.join(partition_offsets, "range").select(
        "source", weight.alias("weight")
    )


def solve_water_filling(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """Return the words per unit of ``weight`` at which the uncapped sources exhaust the budget.

    Each iteration caps every source that exceeds its limit, so the level never decreases.
    """
    level = 0.0
    num_capped = -1
    cap = max_epochs * col("source_size")
    while True:
        exceeds_cap = level * col("weight") > cap
        stats = sources.agg(
            count_if(exceeds_cap).alias("clamped"),
            F.sum(
                budget * col("source_size") - when(exceeds_cap, cap).otherwise(0)
            ).alias("words"),
            F.sum(when(~exceeds_cap, col("weight"))).alias("weight"),
        ).first()
        if stats.clamped == num_capped or not stats.weight:
            return level
        level = max(level, stats.words / stats.weight)
        num_capped = stats.clamped


def _with_word_counts(
    docs: DataFrame, passthrough: Column, config: MixConfig
) -> DataFrame:
    seeded_hash = xxhash64(lit(config.seed), config.id_column, config.text_column)
    word_count = regexp_count(coalesce(config.text_column, lit("")), lit(WORD_PATTERN))
    return docs.select(
        passthrough,
        col(config.source_column).alias("source"),
        word_count.cast("bigint").alias("size"),
        (shiftrightunsigned(seeded_hash, 11) / 2**53).alias("draw"),
    )


def _compute_quotas(
    doc_sizes: DataFrame, weights: Weights, config: MixConfig
) -> DataFrame:
    """Return the per-source targets, epochs and sampling cutoffs that determine copy counts."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    with Scratch(doc_sizes.sparkSession) as scratch:
        sources = scratch.keep(_with_weights(totals, weights))
        level = solve_water_filling(sources, config.budget, config.max_epochs)
        target = least(
            level * col("weight"), float(config.max_epochs) * col("source_size")
        )
        epochs = coalesce(try_divide(target, "source_size"), lit(0.0))
        sources = sources.withColumns({"target": target, "epochs": epochs})
        return materialize(
            join_lookup(sources, _find_sampling_cutoffs(doc_sizes, sources), ["source"])
        )


def _with_weights(totals: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        totals = join_lookup(totals, source_weights, ["source"])
        weight = col("weight").cast("double")
    else:
        cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        weight = coalesce(*cases, lit(0.0))
    return totals.withColumn("weight", greatest(nanvl(weight, lit(0.0)), lit(0.0)))


def _sampling_key() -> Column:
    """Return the sort key used to sample documents for the fractional epoch.

    A large document sorts first with probability equal to the epoch fraction, and last otherwise.
    The cutoff thus falls among small documents, which keeps the sampled word count near the target.
    """
    is_large = col("size") > _LARGE_DOC_FACTOR * col("source_size") / col("documents")
    offset = when(col("draw") < col("epochs") % 1, -1).otherwise(1)
    return col("draw") + when(is_large, offset).otherwise(0)


def _find_sampling_cutoffs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the sampling key at which each source's running word count fills its fractional epoch.

    A source's n documents are aggregated into about sqrt(n) buckets, and only the bucket containing
    the cutoff is sorted. This avoids sorting an entire source in a single task.
    """
    candidates = join_lookup(
        doc_sizes, sources.filter("epochs % 1 > 0"), ["source"], "inner"
    ).select(
        "source",
        "size",
        (col("epochs") % 1 * col("source_size")).alias("wanted"),
        _sampling_key().alias("place"),
        floor(_sampling_key() * sqrt("documents")).alias("stretch"),
    )
    running_total = F.sum("words").over(Window.partitionBy("source").orderBy("stretch"))
    cutoff_buckets = (
        candidates.groupBy("source", "stretch")
        .agg(F.sum("size").alias("words"), F.max("wanted").alias("wanted"))
        .withColumn("lacking", col("wanted") - (running_total - col("words")))
        .filter("lacking > 0 AND lacking <= words")
        .select("source", "stretch", "lacking")
    )
    running_total = F.sum("words").over(Window.partitionBy("source").orderBy("place"))
    return (
        join_lookup(candidates, cutoff_buckets, ["source", "stretch"], "inner")
        .groupBy("source", "place")
        .agg(F.sum("size").alias("words"), F.max("lacking").alias("lacking"))
        .withColumn("lacking", col("lacking") - (running_total - col("words")))
        .filter("lacking > 0 AND lacking <= words")
        .selectExpr(
            "source", "place AS last_place", "2 * lacking >= words AS takes_last"
        )
    )


def _with_copy_counts(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    cutoff = col("last_place")
    is_sampled = (_sampling_key() < cutoff) | (
        (_sampling_key() == cutoff) & col("takes_last")
    )
    copies = floor("epochs") + when(is_sampled, 1).otherwise(0)
    return join_lookup(doc_sizes, quotas, ["source"]).withColumn("copies", copies)
