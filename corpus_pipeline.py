"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last preserves the documents schema. To run the full pipeline:

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES NEW_TOKEN_STORE
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pricewright.llm.decontamination import Benchmark, drop_contaminated
from pricewright.llm.mixing import cyclic_weights, mix_sources
from pricewright.llm.near_dedup import drop_near_duplicates
from pricewright.llm.queries import (
    MIX_CONFIG,
    SOURCE_WEIGHTS,
    ensure_min_partitions,
    read_table,
    store_and_read_back,
    toxicity_model,
)
from pricewright.llm.toxicity import drop_toxic
from pricewright.session import Scratch, get_spark, temporary_workspaces


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model."""
    return drop_toxic(ensure_min_partitions(docs), toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write the mixed corpus to a token store, read it back, and report on each document copy."""
    return store_and_read_back(docs, store)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages in order, materializing intermediate results as Parquet.

    Tokens are written to a new ``store``, which defaults to a path in the shared directory.
    """
    *upstream_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return last_stage(spark, docs, sf_dir, store)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("store", help="the new folder for the token ids")
    options, spark = parser.parse_args(), get_spark()
    with temporary_workspaces(spark):
        report_df = run(spark, options.tables, options.store)
        report_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
