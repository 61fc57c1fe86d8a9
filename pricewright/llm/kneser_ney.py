"""Two interpolated Kneser-Ney bigram models, one for each class of a labelled corpus.

Both start from the pooled counts of the two classes, with standard discounting and backoff to
continuation counts (Chen and Goodman, 1999). They differ in how each n-gram's count is split
between the classes. An n-gram that enough documents associate with a class is split by its observed
positive rate. A rare one uses its backoff's rate: a bigram backs off to its last word, a word to
its stem, and a stem to a shorter stem and finally the corpus prior. Rare forms of an informative
stem therefore pool their evidence, which also covers out-of-vocabulary forms, while other rare
n-grams are about equally likely under both models and add little noise.

The positive (``marked``) class is modelled as ordinary text that contains positive n-grams, so no
n-gram is evidence against it, and padding a text with a common benign passage does not evade
detection. Each bigram is counted once per training text, so that spam does not inflate the counts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    col,
    inline,
    lit,
    struct,
    when,
)

from pricewright.llm.arrays import (
    SLICE_BYTES,
    find,
    mix64,
    lengths_to_segment_ids,
    run_offsets,
    segment_sums,
    slice_batches,
)
from pricewright.llm.words import split_words_with_prefixes

DISCOUNT = 0.75
# Prior odds that an n-gram is associated with a class.
PRIOR_ODDS = 0.003
# A stem is a prefix with a length in STEM_BYTES, shared by at least STEM_FORMS distinct words.
STEM_BYTES = (4, 5, 6, 7)
STEM_FORMS = 2
# Minimum odds ratio, relative to the corpus, for a stem to replace its out-of-vocabulary forms.
_INFORMATIVE_ODDS = 1.5

# An n-gram key (the `expression` column) packs the history id into the high 32 bits and the word id
# into the low 32 bits. Unigrams and stems have history 0, and the start token has word id 1.
_START_TOKEN_ID = 1
_WORD_ID_MASK = 2**32 - 1
_COUNT_COLUMNS = ("count", "marked_count", "documents", "marked_documents")


class ClassModels(NamedTuple):
    """Lookup tables with one row for the negative class and one for the positive class.

    The last column of each table is for unseen n-grams. ``words`` also includes the informative
    stems, each of which represents all of its out-of-vocabulary forms.
    """

    words: np.ndarray
    word_probabilities: np.ndarray
    backoff_weights: np.ndarray
    bigrams: np.ndarray
    bigram_probabilities: np.ndarray

    def probabilities(self, histories: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return P(word | history) for each word under each class."""
        bigram_probs = self.bigram_probabilities[
            :, find(self.bigrams, histories << 32 | words)
        ]
        weights = self.backoff_weights[:, find(self.words, histories)]
        return (
            bigram_probs + weights * self.word_probabilities[:, find(self.words, words)]
        )

    def log_likelihoods(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's negative-class and positive-class log-likelihoods and word count."""
        histories, words, offsets, prefixes = extract_bigrams(texts)
        oov_indices = np.flatnonzero(find(self.words, words) < 0)
        for stems in map(_stems_to_ids, _iter_stems(prefixes[oov_indices])):
            is_informative = find(self.words, stems) >= 0
            words[oov_indices[is_informative]] = stems[is_informative]
        neg_log_probs, pos_log_probs = np.log(
            self.probabilities(histories, words), dtype=np.float64
        )
        return (
            segment_sums(neg_log_probs, offsets),
            segment_sums(pos_log_probs, offsets),
            np.diff(offsets),
        )


def extract_bigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the history ids, word ids, per-text word offsets and word prefixes."""
    tokens, prefixes = split_words_with_prefixes(texts)
    words = _hashes_to_ids(tokens.hashes)
    histories = np.roll(words, 1)
    histories[tokens.offsets[:-1][tokens.lengths > 0]] = _START_TOKEN_ID
    return histories, words, tokens.offsets, prefixes


def fit_class_models(examples: DataFrame) -> ClassModels:
    """Fit the models to rows of ``text`` and ``marked``. The caller must bound the input size.

    Counts are aggregated in Spark. Singleton bigrams and stems contribute their whole count to the
    backoff, so they are not collected to the driver.
    """
    schema = ", ".join(
        f"{name} bigint" for name in ("expression", "head", *_COUNT_COLUMNS)
    )
    prefix_agg = bit_or("head").alias("head")
    count_aggs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    ngram_counts = examples.select("text", "marked").mapInArrow(_count_ngrams, schema)
    ngram_counts = ngram_counts.groupBy("expression").agg(prefix_agg, *count_aggs)

    word_id = col("expression").bitwiseAND(_WORD_ID_MASK)
    is_unigram = col("expression") == word_id
    zero = lit(0).cast("bigint")
    ngram_row = struct("expression", "head", *_COUNT_COLUMNS, zero.alias("histories"))
    zero_columns = (zero.alias(name) for name in ("head", *_COUNT_COLUMNS))
    continuation_row = struct(
        word_id.alias("expression"), *zero_columns, (zero + 1).alias("histories")
    )
    rows = array(
        when(is_unigram | (col("count") > 1), ngram_row),
        when(~is_unigram, continuation_row),
    )
    table = (
        ngram_counts.select(inline(array_compact(rows)))
        .groupBy("expression")
        .agg(
            prefix_agg,
            *(
                F.sum(name).cast("int").alias(name)
                for name in (*_COUNT_COLUMNS, "histories")
            ),
        )
        .filter(f"head = 0 OR histories > 0 OR count >= {STEM_FORMS}")
        .toArrow()
        .sort_by("expression")
    )
    columns = {name: table[name].to_numpy() for name in table.column_names}
    unigram_mask = columns["expression"] >> 32 == 0
    return _build_smoothed_models(
        _rows(columns, unigram_mask), _rows(columns, ~unigram_mask)
    )


def _rows(
    columns: dict[str, np.ndarray], selector: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[selector] for name, values in columns.items()}


def _hashes_to_ids(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> 32, _START_TOKEN_ID + 1).astype(np.int64)


def _iter_stems(prefixes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the word prefixes truncated to each stem length, with 0 for words that are too short."""
    for size in STEM_BYTES:
        yield np.where(prefixes >> 8 * (size - 1), prefixes & 256**size - 1, 0)


def _stems_to_ids(stems: np.ndarray) -> np.ndarray:
    return np.where(stems, _hashes_to_ids(mix64(stems)), 0)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=2 * SLICE_BYTES):
        labels = batch["marked"].to_numpy(zero_copy_only=False).astype(np.int64)
        bigrams, prefixes, doc_indices = _distinct_bigrams(batch["text"])
        is_start = bigrams >> 32 == _START_TOKEN_ID
        zero_prefixes = np.zeros_like(prefixes)
        yield _count_occurrences(bigrams, zero_prefixes, doc_indices, labels)
        yield _count_occurrences(bigrams & _WORD_ID_MASK, prefixes, doc_indices, labels)
        yield _count_occurrences(
            bigrams[is_start] >> 32,
            zero_prefixes[is_start],
            doc_indices[is_start],
            labels,
        )
        for stems in _iter_stems(prefixes):
            has_stem = stems > 0
            yield _count_occurrences(
                _stems_to_ids(stems[has_stem]),
                stems[has_stem],
                doc_indices[has_stem],
                labels,
            )


def _count_occurrences(
    ngrams: np.ndarray,
    prefixes: np.ndarray,
    doc_indices: np.ndarray,
    labels: np.ndarray,
) -> pa.RecordBatch:
    """Count occurrences and documents per n-gram. The input must be ordered by document."""
    order = np.argsort(ngrams, kind="stable")
    offsets = run_offsets(ngrams[order])
    doc_indices = doc_indices[order]
    first_indices = order[offsets[:-1]]
    is_positive = labels[doc_indices]
    is_first_in_doc = np.zeros(len(doc_indices), np.int64)
    is_first_in_doc[offsets[:-1]] = is_first_in_doc[run_offsets(doc_indices)[:-1]] = 1
    counts = (
        segment_sums(flags, offsets)
        for flags in (is_positive, is_first_in_doc, is_first_in_doc * is_positive)
    )
    columns = [
        ngrams[first_indices],
        prefixes[first_indices].view(np.int64),
        np.diff(offsets),
        *counts,
    ]
    return pa.record_batch(columns, ["expression", "head", *_COUNT_COLUMNS])


def _distinct_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct bigrams, last-word prefixes and document indices, in text order."""
    histories, words, offsets, prefixes = extract_bigrams(texts)
    bigrams = histories << 32 | words
    doc_indices = lengths_to_segment_ids(np.diff(offsets))
    first_indices = np.unique(
        mix64(bigrams.view(np.uint64)).view(np.int64) ^ doc_indices, return_index=True
    )[1]
    first_indices.sort()
    return bigrams[first_indices], prefixes[first_indices], doc_indices[first_indices]


def _build_smoothed_models(
    unigrams: dict[str, np.ndarray], bigrams: dict[str, np.ndarray]
) -> ClassModels:
    is_word = (unigrams["histories"] > 0) | (unigrams["expression"] == _START_TOKEN_ID)
    positive_docs, total_docs = (
        unigrams[name][is_word].sum() for name in ("marked_documents", "documents")
    )
    corpus_rate = (positive_docs + 1) / (total_docs + 2)
    stem_rates = _stem_positive_rates(unigrams, is_word, corpus_rate)
    odds_ratios = stem_rates / (1 - stem_rates) * (1 - corpus_rate) / corpus_rate
    in_vocabulary = is_word | (odds_ratios >= _INFORMATIVE_ODDS)
    words = _rows(unigrams, in_vocabulary)
    stem_rates = stem_rates[in_vocabulary]

    vocabulary = words["expression"]
    history_indices = find(vocabulary, bigrams["expression"] >> 32 & _WORD_ID_MASK)
    word_rates = _smoothed_positive_rates(words, stem_rates, corpus_rate)
    word_indices = find(vocabulary, bigrams["expression"] & _WORD_ID_MASK)
    bigram_rates = _smoothed_positive_rates(
        bigrams, word_rates[word_indices], corpus_rate
    )

    def split_by_class(counts: np.ndarray, rates: np.ndarray) -> np.ndarray:
        """Split counts between the classes, rescaling each class to the size of the corpus."""
        return counts * np.array([(1 - rates) / (1 - corpus_rate), rates / corpus_rate])

    def append_oov_column(table: np.ndarray, value: float) -> np.ndarray:
        return np.pad(table, ((0, 0), (0, 1)), constant_values=value).astype(np.float32)

    continuations = split_by_class(
        np.maximum(words["histories"] - DISCOUNT, 0), word_rates
    )
    continuations += split_by_class(
        DISCOUNT * (vocabulary != _START_TOKEN_ID), stem_rates
    )
    continuations = append_oov_column(continuations, DISCOUNT)

    discounted = bigrams["count"] - DISCOUNT
    backoff_mass = words["count"] - np.bincount(
        history_indices, discounted, len(vocabulary)
    )
    class_counts = split_by_class(discounted, bigram_rates)
    totals = backoff_mass + np.array(
        [np.bincount(history_indices, row, len(vocabulary)) for row in class_counts]
    )
    return ClassModels(
        words=vocabulary,
        word_probabilities=continuations / continuations.sum(axis=1, keepdims=True),
        backoff_weights=append_oov_column(backoff_mass / totals, 1),
        bigrams=bigrams["expression"],
        bigram_probabilities=append_oov_column(
            class_counts / totals[:, history_indices], 0
        ),
    )


def _stem_positive_rates(
    unigrams: dict[str, np.ndarray], is_word: np.ndarray, corpus_rate: float
) -> np.ndarray:
    """Return, for each word and stem, the smoothed positive rate of its longest stem."""
    rates = np.full(len(is_word), corpus_rate)
    for stems in _iter_stems(unigrams["head"].view(np.uint64)):
        stem_indices = find(unigrams["expression"], _stems_to_ids(stems))
        form_counts = np.bincount(
            stem_indices[is_word & (stem_indices >= 0)], minlength=len(stem_indices) + 1
        )[stem_indices]
        has_stem = form_counts >= STEM_FORMS
        rates[has_stem] = _smoothed_positive_rates(
            _rows(unigrams, stem_indices[has_stem]), rates[has_stem], corpus_rate
        )
    return rates


def _smoothed_positive_rates(
    counts: dict[str, np.ndarray], backoff_rate: np.ndarray | float, corpus_rate: float
) -> np.ndarray:
    """Return the smoothed fraction of each n-gram's count assigned to the positive class.

    The observed rate is weighted by the posterior probability that the n-gram's document counts
    come from its own rate rather than ``backoff_rate``. Repeats within a document add no evidence.
    """
    total_docs = counts["documents"]
    positive_docs = counts["marked_documents"]
    negative_docs = total_docs - positive_docs
    log_factorials = np.r_[
        0, np.cumsum(np.log(np.arange(1, total_docs.max(initial=0) + 2)))
    ]
    marginal_loglik = (
        log_factorials[positive_docs]
        + log_factorials[negative_docs]
        - log_factorials[total_docs + 1]
    )
    backoff_loglik = positive_docs * np.log(backoff_rate) + negative_docs * np.log1p(
        -backoff_rate
    )
    posterior = logistic(marginal_loglik - backoff_loglik + np.log(PRIOR_ODDS))
    observed_rate = (counts["marked_count"] + backoff_rate) / (counts["count"] + 1)
    return (
        posterior * np.maximum(observed_rate, corpus_rate)
        + (1 - posterior) * backoff_rate
    )


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
