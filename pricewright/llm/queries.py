"""Queries that run the corpus operators on a data directory with their production settings.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<table>.parquet``.
"""

from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, regexp_replace

from pricewright.llm.decontamination import Benchmark, find_contamination
from pricewright.llm.encoding import TokenizerConfig, tokenizer_file
from pricewright.llm.exact_dedup import find_exact_duplicates
from pricewright.llm.frames import text_or_empty
from pricewright.llm.html_extraction import extract_main_text
from pricewright.llm.licenses import scan_licenses
from pricewright.llm.mixing import MixConfig, cyclic_weights, plan_mix
from pricewright.llm.near_dedup import find_near_duplicates
from pricewright.llm.token_store import write_token_store
from pricewright.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pricewright.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
    word_cost_table,
)
from pricewright.session import new_workspace_path

MIX_CONFIG = MixConfig(budget=1.5, max_epochs=2)
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
TOKENIZER, END_ID = "word_bpe_49k.json", 1

# Matches scripts, styles, comments and tags, which contain no visible page text.
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^<>]*+>"
)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the representative of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of each document."""
    return find_near_duplicates(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return find_contamination(docs, Benchmark(read_table(spark, data_dir, "benchmark")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    scores = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license texts and notices found in each document."""
    return scan_licenses(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The pages are unlabeled. The vocabulary is built from all page text, and training labels come
    from whether word segmentation finds a listed word in the host name.
    """

    @arrow_udf("string")
    def unescape_html(texts: pa.Array) -> pa.Array:
        return pa.array(
            (unescape(text.as_py()) for text in texts), pa.string(), size=len(texts)
        )

    pages = read_table(spark, data_dir, "pages")
    word_costs = word_cost_table(
        pages,
        unescape_html(regexp_replace(text_or_empty("html"), _MARKUP_PATTERN, " ")),
    )
    return classify_urls(
        pages,
        fit_url_model(label_by_host_words(pages, word_costs), word_costs),
        URL_RULES,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `store_and_read_back` report for all documents."""
    return store_and_read_back(read_table(spark, data_dir, "documents"))


def store_and_read_back(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write a token store, by default in the shared workspace, and read every document back.

    Return each document's offset in the token stream and a checksum of its token ids.
    """
    spark = docs.sparkSession
    tokenizer_config = TokenizerConfig(tokenizer_file(TOKENIZER), END_ID, wordwise=True)
    store = write_token_store(docs, path or new_workspace_path(spark), tokenizer_config)
    return store.fetch(store.keys(spark), packed=True).select(
        col("id").alias("doc_id"),
        "start",
        "n_tokens",
        crc32("token_ids").alias("ids_crc32"),
        "copy",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model to the labels that are not held out."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism, skipping the shuffle if it is already met."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
