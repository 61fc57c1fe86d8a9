"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25. Each passage of a document is a query that retrieves all
items above a score threshold. Each candidate is then verified by the n-gram overlap of its question
and answer with the text around the passage. Documents that share no n-gram with any item cannot
pass verification, so they are not searched.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pricewright.llm.arrays import (
    find,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_batches,
)
from pricewright.llm.bm25 import (
    InvertedIndex,
    CorpusStats,
    build_index,
    search,
    word_score_fractions,
)
from pricewright.llm.frames import (
    row_fingerprint,
    pack_with_fingerprint,
    broadcast_if_small,
    text_or_empty,
)
from pricewright.llm.words import WordHashes, ngrams, split_words, window_hashes
from pricewright.session import Scratch, materialize

# Fields are indexed in entries of at most this many words. Passages are twice as long and start
# this far apart, so a copy of an entry is always fully contained in one passage.
STRIDE = 64

# Fraction of the score threshold that an entry's most frequent terms may cover without postings.
_DEFERRED_FRACTION = 0.6
_EPSILON = 1e-6

_LEAK_SCHEMA = "item bigint, bm25 double, question_overlap double, answer_overlap double, at_word bigint"


@dataclass(frozen=True)
class Benchmark:
    """A table of benchmark items and the thresholds used to detect leaks.

    An item has leaked if the n-grams of ``run_words`` words that it shares with the text around a
    retrieved passage cover at least ``min_overlap`` of its question or answer. Case and punctuation
    are ignored. A field shorter than one n-gram could match by chance, so its overlap is reported
    but does not count as a leak.

    An item is retrieved if a passage contains ``min_score`` of the BM25 weight of one of its
    entries, or the minimum weight that ``min_overlap`` implies for that entry. A copy with that
    much overlap is therefore never missed, however common its words are.

    The index is broadcast in shards of about ``index_words`` words, and the documents are scanned
    once per shard. All shards use the same corpus statistics, so sharding does not affect results.
    """

    items: DataFrame
    id_column: str = "item_id"
    question_column: str = "text"
    answer_column: str | None = None
    min_score: float = 0.45
    min_overlap: float = 0.5
    run_words: int = 5
    index_words: int = 2_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, a ``contaminated`` flag, and its ``leaks``.

    Each leak has the ``item_id``, its best normalized ``bm25`` score, ``question_overlap``,
    ``answer_overlap`` (null for a field without words) and ``at_word``: the word offset of the
    first passage that reaches ``min_score``, or of the highest-scoring passage if none does.

    Null and empty texts are clean, and null and empty items never match. Each row is evaluated
    independently on its full text, so ids may be null or duplicated. With an empty benchmark every
    row is clean; empty input gives empty output. Other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        items = scratch.keep(_tokenize_items(benchmark))
        shards = _build_index_shards(items, benchmark, scratch)
        matches = _find_leaks(docs, shards, id_column, text_column, scratch)
        leak = struct(
            "item_id", "bm25", "question_overlap", "answer_overlap", "at_word"
        )
        with_item_ids = matches.join(items.select("item", "item_id"), "item")
        leaks = materialize(
            with_item_ids.select("address", leak.alias("leak")).distinct()
        )
    leaks_by_doc = leaks.groupBy("address").agg(
        sort_array(collect_list("leak")).alias("leaks")
    )
    doc_keys = docs.select(
        col(id_column).alias("id"), row_fingerprint(id_column, text_column)
    )
    return doc_keys.join(leaks_by_doc, "address", "left").select(
        col("id").alias(id_column),
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: Benchmark,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `find_contamination` reports as clean, keeping all columns.

    The first index shard, which is the only one for most benchmarks, is applied as a filter and
    needs no shuffle however many rows leak. Only matches from later shards need an anti join.
    """
    with Scratch(docs.sparkSession) as scratch:
        shards = _build_index_shards(
            scratch.keep(_tokenize_items(benchmark)), benchmark, scratch
        )
        if not (first_shard := next(shards, None)):
            return docs
        leaks = _find_leaks(docs, shards, id_column, text_column, scratch).select(
            "address"
        )
        if not leaks.isEmpty():
            packed_docs = pack_with_fingerprint(docs, id_column, text_column)
            clean_docs = packed_docs.join(
                broadcast_if_small(materialize(leaks)), "address", "anti"
            )
            docs = clean_docs.select("row.*")
    return docs.filter(first_shard.is_clean(text_column))


@dataclass(frozen=True)
class _IndexShard:
    """A broadcast shard of the index, with the thresholds from its `Benchmark`."""

    tables: Broadcast
    min_score: float
    min_overlap: float
    run_words: int

    def is_clean(self, text_column: str) -> Column:
        @arrow_udf("boolean")
        def has_no_leaks(texts: pa.Array) -> pa.Array:
            clean_mask = np.ones(len(texts), bool)
            batch = pa.record_batch({"address": np.arange(len(texts)), "text": texts})
            for leaks in self.scan([batch]):
                clean_mask[leaks["address"].to_numpy()] = False
            return pa.array(clean_mask)

        return has_no_leaks(text_or_empty(text_column))

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the leaks found in batches with ``address`` and ``text`` columns."""
        index, boosts, entry_to_item, item_keys, fields, benchmark_ngrams = (
            self.tables.value
        )
        index, fields = InvertedIndex(*index), [WordHashes(*field) for field in fields]
        types = pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()
        names = ["address", *(field.split()[0] for field in _LEAK_SCHEMA.split(","))]

        @cache
        def get_item_ngrams(item: int) -> list[int]:
            field_ngrams = [
                window_hashes(field.of(item), self.run_words) for field in fields
            ]
            return np.concatenate(field_ngrams).tolist()

        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            candidates = defaultdict(list)
            leaks = []
            shared_ngrams = _find_shared_ngrams(
                ngrams(words, self.run_words), benchmark_ngrams
            )
            for doc_idx, start, entry, score in _retrieve(
                index, words, list(shared_ngrams), self.min_score
            ):
                if not shared_ngrams[doc_idx].isdisjoint(
                    get_item_ngrams(item := entry_to_item[entry])
                ):
                    candidates[doc_idx, item].append(
                        (start, score / float(boosts[entry]))
                    )
            for (doc_idx, item), passages in candidates.items():
                starts, scores = zip(*passages)
                context = words.of(doc_idx)[
                    max(min(starts) - STRIDE, 0) : max(starts) + 3 * STRIDE
                ]
                item_fields = [field.of(item) for field in fields]
                overlaps = [
                    _overlap_ratio(field, context, self.run_words)
                    for field in item_fields
                ]
                if any(map(self._proves_leak, item_fields, overlaps)):
                    cutoff = min(self.min_score, max(scores)) - _EPSILON
                    at_word = min(start for start, score in passages if score >= cutoff)
                    leaks.append(
                        (
                            doc_idx,
                            item_keys[item],
                            round(max(scores), 6),
                            *overlaps,
                            at_word,
                        )
                    )
            if leaks:
                doc_indices, *columns = zip(*leaks)
                arrays = [
                    batch["address"].take(list(doc_indices)),
                    *map(pa.array, columns, types),
                ]
                yield pa.record_batch(arrays, names)

    def _proves_leak(self, field: np.ndarray, overlap: float | None) -> bool:
        return len(field) >= self.run_words and overlap >= self.min_overlap


def _find_leaks(
    docs: DataFrame,
    shards: Iterable[_IndexShard],
    id_column: str,
    text_column: str,
    scratch: Scratch,
) -> DataFrame:
    """Return the leaks found by the given shards, each with its document's ``address``."""
    texts = docs.select(
        row_fingerprint(id_column, text_column),
        text_or_empty(text_column).alias("text"),
    )
    schema = (
        f"address {texts.schema['address'].dataType.simpleString()}, {_LEAK_SCHEMA}"
    )
    leak_dfs = [docs.sparkSession.createDataFrame([], schema).limit(0)]
    for shard in shards:
        leak_dfs.append(scratch.keep(texts.mapInArrow(shard.scan, schema)))
        shard.tables.unpersist()
    return reduce(DataFrame.union, leak_dfs)


def _tokenize_items(benchmark: Benchmark) -> DataFrame:
    @arrow_udf("array<bigint>")
    def hash_words(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        return to_list_array(words.hashes.view(np.int64), words.offsets)

    return benchmark.items.select(
        monotonically_increasing_id().alias("item"),
        col(benchmark.id_column).alias("item_id"),
        hash_words(text_or_empty(benchmark.question_column)).alias("question"),
        hash_words(text_or_empty(benchmark.answer_column or lit(""))).alias("answer"),
    )


def _build_index_shards(
    items: DataFrame, benchmark: Benchmark, scratch: Scratch
) -> Iterator[_IndexShard]:
    """Lazily build and broadcast each index shard, along with its items' word hashes."""
    fields = items.selectExpr("item", "explode(array(question, answer)) AS field")
    # The last entry of a long field overlaps the previous one to avoid a short trailing entry.
    starts_expr = f"sequence(0, size(field) - 1, {STRIDE})"
    entry_expr = (
        f"slice(field, 1 + greatest(least(start, size(field) - {STRIDE}), 0), {STRIDE})"
    )
    entries = fields.filter(size("field") >= benchmark.run_words).selectExpr(
        "item",
        "size(field) AS length",
        f"explode(transform({starts_expr}, start -> {entry_expr})) AS words",
    )
    num_entries, num_words = entries.agg(count("*"), F.sum(size("words"))).first()
    terms = entries.select("item", explode(array_distinct("words")).alias("term"))
    doc_freqs = scratch.keep(terms.groupBy("term").count())

    num_shards = math.ceil((num_words or 0) / benchmark.index_words)
    deferred_share = _DEFERRED_FRACTION * min(benchmark.min_score, 1)
    for shard_id in range(num_shards):
        in_shard = pmod(xxhash64("item"), lit(num_shards)) == shard_id
        shard_entries = entries.filter(in_shard).toArrow()
        if not shard_entries.num_rows:
            continue
        shard_items = (
            items.filter(in_shard)
            .join(entries, "item", "semi")
            .toArrow()
            .sort_by("item")
        )
        shard_terms = doc_freqs.join(terms.filter(in_shard), "term", "semi").toArrow()
        hashes = shard_terms["term"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        counts = shard_terms["count"].to_numpy()[order]
        stats = CorpusStats(num_entries, num_words / num_entries, hashes[order], counts)
        item_keys = shard_items["item"].to_numpy()
        entry_words = _to_word_hashes(shard_entries["words"])
        field_lengths = shard_entries["length"].to_numpy()
        lower_bounds = _score_lower_bounds(
            entry_words, field_lengths, stats, benchmark.min_overlap
        )
        boosts = np.maximum(benchmark.min_score / lower_bounds * (1 + _EPSILON), 1)
        shard_fields = [
            _to_word_hashes(shard_items[field]) for field in ("question", "answer")
        ]
        field_ngrams = [
            ngrams(field, benchmark.run_words).hashes for field in shard_fields
        ]
        tables = (
            tuple(build_index(entry_words, stats, deferred_share, boosts)),
            boosts,
            find(item_keys, shard_entries["item"].to_numpy()),
            item_keys,
            [tuple(field) for field in shard_fields],
            np.unique(np.concatenate(field_ngrams)),
        )
        broadcast_tables = items.sparkSession.sparkContext.broadcast(tables)
        yield _IndexShard(
            broadcast_tables,
            benchmark.min_score,
            benchmark.min_overlap,
            benchmark.run_words,
        )


def _score_lower_bounds(
    entries: WordHashes,
    field_lengths: np.ndarray,
    stats: CorpusStats,
    min_overlap: float,
) -> np.ndarray:
    """Return a score lower bound per entry. A field with ``min_overlap`` reaches at least one."""
    covered_words = np.maximum(np.ceil(min_overlap * field_lengths - _EPSILON), 1)
    num_leading = (field_lengths - 1) // STRIDE
    tail_lengths = field_lengths - num_leading * STRIDE
    # Worst case: covered words are spread evenly over the entries, and the last adds only its tail.
    min_words = np.ceil(
        np.maximum(
            covered_words / (num_leading + 1),
            (covered_words - tail_lengths) / np.maximum(num_leading, 1),
        )
    )
    fractions = word_score_fractions(entries, stats)
    entry_ids = entries.owners
    sorted_fractions = fractions[np.lexsort((fractions, entry_ids))]
    return np.bincount(
        entry_ids,
        sorted_fractions * (concat_ranges(0, entries.lengths) < min_words[entry_ids]),
    )


def _to_word_hashes(column: pa.ChunkedArray) -> WordHashes:
    list_array = column.combine_chunks()
    hashes = list_array.flatten().to_numpy().view(np.uint64)
    return WordHashes(hashes, lengths_to_offsets(list_array.value_lengths().to_numpy()))


def _find_shared_ngrams(
    doc_ngrams: WordHashes, benchmark_ngrams: np.ndarray
) -> dict[int, set[int]]:
    """Map each document to the ``benchmark_ngrams`` it contains, omitting documents with none."""
    is_match = find(benchmark_ngrams, doc_ngrams.hashes) >= 0
    shared_ngrams = defaultdict(set)
    for doc_idx, ngram in zip(
        doc_ngrams.owners[is_match].tolist(), doc_ngrams.hashes[is_match].tolist()
    ):
        shared_ngrams[doc_idx].add(ngram)
    return shared_ngrams


def _retrieve(
    index: InvertedIndex, words: WordHashes, candidate_docs: list[int], min_score: float
) -> Iterator[tuple]:
    """Yield (document index, passage offset, entry, score) for each hit in ``candidate_docs``."""
    if not candidate_docs:
        return
    words = WordHashes(
        np.concatenate([*map(words.of, candidate_docs)]),
        lengths_to_offsets(words.lengths[candidate_docs]),
    )
    passage_counts = np.maximum(-(-words.lengths // STRIDE) - 1, 1)
    passage_offsets = lengths_to_offsets(passage_counts)
    terms = find(index.terms, words.hashes)
    in_index = terms >= 0
    terms = terms[in_index]
    doc_indices = words.owners[in_index]
    strides = concat_ranges(0, words.lengths)[in_index]
    strides //= STRIDE

    # A word belongs to the passage that starts at its stride and to the previous passage.
    keys = (passage_offsets[doc_indices] + strides) << 32 | terms
    pairs = np.sort(
        np.concatenate(
            [keys[strides < passage_counts[doc_indices]], keys[strides > 0] - (1 << 32)]
        )
    )
    pairs = pairs[run_offsets(pairs)[:-1]]
    for hits in search(index, pairs >> 32, pairs & 0xFFFFFFFF, min_score):
        doc_indices = np.searchsorted(passage_offsets, hits.queries, "right") - 1
        starts = (hits.queries - passage_offsets[doc_indices]) * STRIDE
        doc_indices = np.take(candidate_docs, doc_indices)
        yield from zip(
            doc_indices.tolist(), starts.tolist(), hits.entries, hits.scores.tolist()
        )


def _overlap_ratio(
    field: np.ndarray, context: np.ndarray, ngram_size: int
) -> float | None:
    """Return the fraction of a field's words covered by n-grams that also occur in ``context``."""
    if not len(field):
        return None
    window_size = min(ngram_size, len(field))
    is_shared = np.isin(
        window_hashes(field, window_size), window_hashes(context, window_size)
    )
    return float(np.mean(np.convolve(is_shared, np.ones(window_size)) > 0))
