"""URL filtering with allow/block rules and a classifier over host and path words.

A matching rule takes precedence. For all other URLs, the host is segmented into its most likely
words using a unigram model and the Viterbi algorithm, and multinomial naive Bayes classifies the
URL from its host and path words.
"""

import math
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    length,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from pricewright.llm.frames import text_or_empty
from pricewright.session import Scratch, create_local_dataframe, materialize

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate gambling, adult content, drug sales, spam and advertising.
BLOCKED_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "roulette", "slots"),
    *("adult", "escort", "nude", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("phishing", "spam", "warez"),
    *("ads", "adserver", "popunder"),
)
# Words that are common in host names and rare in prose.
WEB_WORDS = ("blog", "com", "edu", "gov", "info", "net", "online", "org", "web", "www")

# Number of buckets for feature hashing, which bounds the model size regardless of the input URLs.
NUM_FEATURES = 1 << 20
_MAX_WORD_LENGTH = 24
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A DataFrame with ``word`` and ``cost`` columns, or a small in-memory mapping of word to cost.
WordCosts = DataFrame | Mapping[str, float]


class Rule(NamedTuple):
    """An allow or block verdict for a host and its subdomains, limited to a path prefix."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Word segmentation costs, plus the prior and per-feature log odds of blocking."""

    costs: WordCosts
    prior: float
    weights: Broadcast

    def block_probability(self, host_words: Column, path: Column) -> Column:
        prior, weights = self.prior, self.weights

        @arrow_udf("double")
        def predict_probability(words: pa.Array, paths: pa.Array) -> pa.Array:
            features = map(_hash_features, words.to_pylist(), paths.to_pylist())
            log_odds = np.array(
                [prior + weights.value[indices].sum() for indices in features]
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)), pa.float64())

        return predict_probability(host_words, path)


def extract_host(url: str | Column) -> Column:
    """Extract the text from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return translate(
        regexp_extract(text_or_empty(url), "://([^/?#]*)", 1), _UPPER, _UPPER.lower()
    )


def extract_path(url: str | Column) -> Column:
    """Extract the path after the host, excluding the query string and fragment."""
    return regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def word_cost_table(
    texts_df: DataFrame,
    column: str | Column = "text",
    known_words: Collection[str] = BLOCKED_WORDS + WEB_WORDS,
) -> DataFrame:
    """Return each ``word`` in the corpus with its ``cost``, its negative log relative frequency.

    Each of the ``known_words`` gets a frequency of at least 1 in 10,000. Words longer than the
    maximum that `segment` considers only contribute to the total count.
    """
    spark = texts_df.sparkSession
    words = explode(regexp_extract_all(lower(text_or_empty(column)), lit(r"\p{L}+"), 0))
    word_or_null = when(length("word") <= _MAX_WORD_LENGTH, col("word")).alias("word")
    known_costs_df = _costs_to_df(spark, dict.fromkeys(known_words, math.log(10_000)))
    with Scratch(spark) as scratch:
        counts_df = scratch.keep(
            texts_df.select(words.alias("word")).groupBy(word_or_null).count()
        )
        total_words = counts_df.agg(F.sum("count")).first()[0] or 0
        costs_df = counts_df.dropna().select(
            "word", log(total_words / col("count")).alias("cost")
        )
        return materialize(
            costs_df.union(known_costs_df)
            .groupBy("word")
            .agg(F.min("cost").alias("cost"))
        )


def collect_word_costs(
    texts_df: DataFrame,
    column: str | Column = "text",
    known_words: Collection[str] = BLOCKED_WORDS + WEB_WORDS,
) -> dict[str, float]:
    """Collect the full `word_cost_table` to the driver, for use with `segment` outside Spark."""
    return dict(word_cost_table(texts_df, column, known_words).collect())


def segment(text: str, costs: Mapping[str, float]) -> list[str]:
    """Split a string of letters into the word sequence with the lowest total cost.

    An out-of-vocabulary word has a probability of 1 in 10,000, divided by ten for each letter.
    """
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(max(end - _MAX_WORD_LENGTH, 0), end):
            cost = costs.get(text[start:end], (4 + end - start) * math.log(10))
            candidates.append((best[start][0] + cost, start))
        best.append(min(candidates))
    words, end = [], len(text)
    while end:
        words.append(text[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def label_by_host_words(
    pages_df: DataFrame,
    costs: WordCosts,
    blocked_words: Collection[str] = BLOCKED_WORDS,
    url_column: str = "url",
) -> DataFrame:
    """Generate weak labels for unlabelled URLs: ``blocked`` if the host has a blocklisted word."""
    urls_df = pages_df.select(
        col(url_column).alias("url"), extract_host(url_column).alias("host")
    )
    blocklist = lit(list(blocked_words)).cast("array<string>")
    is_blocked = arrays_overlap("host_words", blocklist).alias("blocked")
    return _with_host_words(urls_df, costs).select("url", is_blocked)


def fit_url_model(
    examples_df: DataFrame, costs: WordCosts, smoothing: float = 0.1
) -> UrlModel:
    """Fit multinomial naive Bayes on all rows, using the ``url`` and ``blocked`` columns.

    Each feature gets a pseudocount of ``smoothing``, split between the classes in proportion to
    their sizes so that unseen words favour neither class. Rows with a null label are ignored, and
    duplicate rows each count. If there are no blocked examples, the model blocks nothing.
    """
    sc = examples_df.sparkSession.sparkContext

    @arrow_udf("array<int>")
    def extract_features(host_words: pa.Array, paths: pa.Array) -> pa.Array:
        features = map(_hash_features, host_words.to_pylist(), paths.to_pylist())
        # Add a sentinel feature at index NUM_FEATURES to count the examples in each class.
        return pa.array(
            [[NUM_FEATURES, *indices] for indices in features], pa.list_(pa.int32())
        )

    is_blocked = col("blocked").cast("boolean")
    urls_df = examples_df.select("url", "blocked", extract_host("url").alias("host"))
    feature = explode(extract_features("host_words", extract_path("url"))).alias(
        "feature"
    )
    table = (
        _with_host_words(urls_df, costs)
        .select(is_blocked, feature)
        .groupBy("feature")
        .agg(count_if(~is_blocked).alias(ALLOW), count_if(is_blocked).alias(BLOCK))
        .toArrow()
    )
    counts = np.zeros((2, NUM_FEATURES + 1))
    counts[:, table["feature"].to_numpy()] = (
        table[ALLOW].to_numpy(),
        table[BLOCK].to_numpy(),
    )
    counts, (num_allowed, num_blocked) = counts[:, :-1], counts[:, -1]
    class_totals = counts.sum(axis=1, keepdims=True)
    if not class_totals.all():
        prior = math.inf if num_blocked > num_allowed else -math.inf
        return UrlModel(costs, prior, sc.broadcast(np.zeros(NUM_FEATURES, np.float32)))
    allowed_log_probs, blocked_log_probs = np.log(
        counts / class_totals + smoothing / class_totals.sum()
    )
    weights = sc.broadcast((blocked_log_probs - allowed_log_probs).astype(np.float32))
    return UrlModel(costs, math.log(num_blocked / num_allowed), weights)


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict`` and model outputs.

    The longest matching rule applies, with ties going to the longer host and then to the block
    rule. If no rule matches, a URL is blocked when its ``block_probability`` exceeds ``threshold``.
    A URL that is null or has no ``://`` gets an empty host and path and falls back to the model's
    prior. Rows are classified independently, so ids may be null or duplicated. Empty input produces
    no rows, and other columns are ignored.
    """
    host, path = col("host"), col("path")
    rule_exprs = []
    for rule in sorted(rules, key=_precedence, reverse=True):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {rule.verdict!r}.")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_exprs.append(when(is_match, lit([rule.host + rule.path, rule.verdict])))

    parsed_df = pages_df.select(
        col(id_column).alias("id"),
        extract_host(url_column).alias("host"),
        extract_path(url_column).alias("path"),
    )
    matched_rule = coalesce(*rule_exprs, lit(None).cast("array<string>"))
    scored_df = _with_host_words(parsed_df, model.costs).withColumns(
        {
            "ruled": matched_rule,
            "block_probability": model.block_probability(col("host_words"), path),
        }
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        col("id").alias(id_column),
        host,
        path,
        col("ruled")[0].alias("rule"),
        coalesce(col("ruled")[1], model_verdict).alias("verdict"),
        "host_words",
        "block_probability",
    )


def _precedence(rule: Rule) -> tuple:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK


def _costs_to_df(spark: SparkSession, costs: WordCosts) -> DataFrame:
    if isinstance(costs, DataFrame):
        return costs
    records = [{"word": word, "cost": cost} for word, cost in costs.items()]
    return create_local_dataframe(spark, records, "word string, cost double")


def _with_host_words(df: DataFrame, costs: WordCosts) -> DataFrame:
    """Add a ``host_words`` column by segmenting each row's ``host``.

    Each distinct host is segmented once. Its substrings are joined to the cost table, so no process
    needs to hold the full vocabulary in memory.
    """

    @arrow_udf("array<string>")
    def extract_substrings(hosts: pa.Array) -> pa.Array:
        return pa.array(
            map(_substrings, hosts.to_pylist()), pa.list_(pa.string()), size=len(hosts)
        )

    @arrow_udf("array<string>")
    def segment_hosts(hosts: pa.Array, matched_costs: pa.Array) -> pa.Array:
        words = []
        for host, entries in zip(hosts.to_pylist(), matched_costs):
            host_costs = {
                entry["word"]: entry["cost"] for entry in entries.as_py() or ()
            }
            words.append(
                [
                    word
                    for token in _tokenize_host(host)
                    for word in segment(token, host_costs)
                ]
            )
        return pa.array(words, pa.list_(pa.string()))

    with Scratch(df.sparkSession) as scratch:
        hosts_df = scratch.keep(df.select("host").distinct())
        host_costs_df = (
            hosts_df.select(
                "host", explode_outer(extract_substrings("host")).alias("word")
            )
            .join(_costs_to_df(df.sparkSession, costs), "word")
            .groupBy("host")
            .agg(collect_list(struct("word", "cost")).alias("found"))
        )
        words = segment_hosts("host", "found").alias("host_words")
        segmented_df = materialize(
            hosts_df.join(host_costs_df, "host", "left").select("host", words)
        )
    return df.join(segmented_df, "host", "left")


def _tokenize_host(host: str) -> list[str]:
    return _LETTERS_PATTERN.findall(host.lower())


def _substrings(host: str) -> list[str]:
    windows = {
        token[i : i + _MAX_WORD_LENGTH]
        for token in _tokenize_host(host)
        for i in range(len(token))
    }
    return list({window[: end + 1] for window in windows for end in range(len(window))})


def _hash_features(host_words: list[str], path: str) -> list[int]:
    tokens = [
        *host_words,
        *(f"/{word}" for word in _LETTERS_PATTERN.findall(unquote(path).lower())),
    ]
    return [xxhash.xxh32_intdigest(token.encode()) % NUM_FEATURES for token in tokens]
