"""Train an independent direction model for each symbol in a single Spark job.

Boosted trees only use binned feature values, so Spark pre-aggregates label counts per combination
of bins. With six bins for each of eight features, the task that fits a symbol receives at most
6 ** 8 aggregated rows (a few hundred in practice), regardless of the symbol's row count.
"""

import uuid
from dataclasses import asdict
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, create_map, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from pricewright.models import forest
from pricewright.models.registry import Registry
from pricewright.models.trend import DEFAULT_SEED, TreeParams
from pricewright.operators.features import FEATURES
from pricewright.operators.keyed import join_lookup
from pricewright.operators.runs import SYMBOL_EXPERIMENT_PREFIX
from pricewright.operators.series import BLOCK_COLUMN
from pricewright.operators.splits import IS_TEST, IS_TRAIN
from pricewright.session import Scratch, materialize
from pricewright.sources.store import Store, TableSpec

# A single symbol has little training data, so use shallow trees and few bins.
SYMBOL_SETTINGS = TreeParams(
    n_estimators=20, max_depth=1, learning_rate=0.1, max_bins=6
)

SYMBOL_MODELS = TableSpec(
    "symbol_models",
    f"symbol string, train_rows bigint, trees array<{forest.TREE_TYPE}>",
)

_LABEL_COUNTS = ("downs", "ups")


def backtest_symbol_models(
    registry: Registry, split_df: DataFrame, tree_params: TreeParams = SYMBOL_SETTINGS
) -> DataFrame:
    """Fit and save each symbol's model, record its run, and return its test predictions."""
    start_time = datetime.now(UTC)
    df = materialize(split_df)
    fit_symbol_models(registry.store, df.where(IS_TRAIN), tree_params)
    predictions = materialize(predict_by_symbol(registry.store, df.where(IS_TEST)))

    param_cols = (
        lit(str(value)) for pair in asdict(tree_params).items() for value in pair
    )
    runs = predictions.groupBy("symbol").agg(
        expr(f"md5('{uuid.uuid4().hex}' || symbol) AS run_id"),
        expr(f"'{SYMBOL_EXPERIMENT_PREFIX}' || symbol AS experiment"),
        expr("'backtest' AS run_name"),
        expr("NULL AS parent_run_id"),
        expr("'FINISHED' AS status"),
        lit(start_time).alias("start_time"),
        lit(datetime.now(UTC)).alias("end_time"),
        lit(registry.store.path(SYMBOL_MODELS.name)).alias("model_path"),
        create_map(*param_cols).alias("params"),
        expr("map('accuracy', avg(double(prediction = target))) AS metrics"),
        expr("map() AS tags"),
    )
    registry.record_table(runs)
    return predictions


def fit_symbol_models(
    store: Store, train_df: DataFrame, tree_params: TreeParams = SYMBOL_SETTINGS
) -> None:
    """Fit a model for each symbol in ``train_df`` and upsert it into the model table.

    The inner bins are equal-width and span one standard deviation either side of the symbol's mean.
    Unlike approximate quantiles, they do not depend on partitioning, and hence on other symbols.
    """
    if (inner_bins := tree_params.max_bins - 2) < 1:
        raise ValueError("A symbol's model needs at least three bins.")
    bound_exprs = [
        expr(f"avg({name}) {sign} stddev_pop({name}) AS {name}_{suffix}")
        for name in FEATURES
        for suffix, sign in (("from", "-"), ("to", "+"))
    ]

    def build_bin_expr(name: str) -> str:
        # Bucket in descending order so boundary values fall in the lower bin, matching tree splits.
        reversed_bucket = f"width_bucket({name}, {name}_to, {name}_from, {inner_bins})"
        return f"coalesce({inner_bins + 1} - {reversed_bucket}, 0) AS {name}"

    def fit_symbol(histogram: pa.Table, symbol_bounds: pa.Table) -> pa.Table:
        [bounds] = symbol_bounds.to_pylist()
        edges = np.full((len(FEATURES), tree_params.max_bins), np.inf)
        edges[:, :-1] = [
            np.linspace(bounds[f"{name}_from"], bounds[f"{name}_to"], inner_bins + 1)
            for name in FEATURES
        ]
        histogram = histogram.sort_by([(name, "ascending") for name in FEATURES])
        bins = forest.stack_columns(histogram, FEATURES)
        counts = forest.stack_columns(histogram, _LABEL_COUNTS)
        trees = forest.fit_boosted_trees(edges, bins, counts, tree_params, DEFAULT_SEED)
        arrow_trees = pa.array([trees], pa.list_(forest.ARROW_TREE_TYPE))
        return pa.table(
            {
                "symbol": symbol_bounds["symbol"],
                "train_rows": [counts.sum()],
                "trees": arrow_trees,
            }
        )

    with Scratch(store.spark) as scratch:
        bounds_df = scratch.keep(train_df.groupBy("symbol").agg(*bound_exprs))
        binned_df = train_df.join(bounds_df, "symbol").selectExpr(
            "symbol", *map(build_bin_expr, FEATURES), "target"
        )
        models = (
            binned_df.groupBy("symbol", *FEATURES)
            .agg(
                expr("count_if(target = 0) AS downs"),
                expr("count_if(target = 1) AS ups"),
            )
            .groupBy("symbol")
            .cogroup(bounds_df.toDF(*bounds_df.columns).groupBy("symbol"))
            .applyInArrow(fit_symbol, SYMBOL_MODELS.schema)
        )
        store.table(SYMBOL_MODELS).upsert(models, ["symbol"])


def predict_by_symbol(
    store: Store, df: DataFrame, block_rows: int = 100_000
) -> DataFrame:
    """Add ``train_rows`` and ``prediction`` columns, dropping symbols that have no model.

    Each symbol is scored in blocks of up to roughly ``block_rows`` rows, at any bar frequency.
    """
    group_keys = ["symbol", BLOCK_COLUMN]
    block_counts = df.groupBy("symbol").agg(
        ceil(count("*") / block_rows).alias("_blocks")
    )
    models = store.read(SYMBOL_MODELS).join(block_counts, "symbol")
    salted_df = (
        join_lookup(df, models.drop("trees"), ["symbol"], "inner")
        .withColumn(BLOCK_COLUMN, pmod(xxhash64("open_time"), "_blocks"))
        .drop("_blocks")
    )
    schema = (
        salted_df.drop(BLOCK_COLUMN).selectExpr("*", "int(NULL) AS prediction").schema
    )
    arrow_schema = to_arrow_schema(schema)

    def predict_block(block: pa.Table, model: pa.Table) -> pa.Table:
        trees = forest.trees_from_arrow(model["trees"][0].values)
        predictions = pa.array(
            forest.predict_log_odds(trees, forest.stack_columns(block, FEATURES)) > 0
        )
        return (
            block.drop_columns(BLOCK_COLUMN)
            .append_column("prediction", predictions)
            .cast(arrow_schema)
        )

    # Replicate each model per block to avoid shuffling a copy with every row.
    block_models = models.selectExpr(
        "symbol", "explode(sequence(0L, _blocks - 1))", "trees"
    )
    return (
        salted_df.groupBy(*group_keys)
        .cogroup(block_models.toDF(*group_keys, "trees").groupBy(*group_keys))
        .applyInArrow(predict_block, schema)
    )
