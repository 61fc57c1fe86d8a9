"""A BM25 inverted index that uses block-max WAND to find every entry above a score threshold.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011), with
blocks aligned on entry ids as in Dimopoulos, Nepomnyachiy and Suel (2013). Scores are normalized by
the entry's self-score, so 1 means that a query contains all of its terms, and a single threshold
applies to every entry.

The most frequent terms account for most postings but little weight, and would make every query
visit every block. Each entry therefore defers its most frequent terms, up to a fixed fraction of
its weight. WAND searches the remaining postings with the threshold lowered by that fraction, and
the deferred weights are added for the few resulting candidates. No hits are lost, and scores are
exact.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pricewright.llm.arrays import (
    find,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from pricewright.llm.words import WordHashes

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

BLOCK_SIZE = 8
_LANES_PER_BATCH = 1 << 17
_CURSORS_PER_BATCH = 1 << 15
_EPSILON = 1e-9


class CorpusStats(NamedTuple):
    """Statistics for the whole corpus, of which an index may cover only one shard."""

    entries: int
    mean_length: float
    terms: np.ndarray
    frequencies: np.ndarray


class Hits(NamedTuple):
    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class InvertedIndex(NamedTuple):
    """Postings sorted by term and entry.

    A block holds one term's postings for a range of `BLOCK_SIZE` consecutive entries.
    """

    terms: np.ndarray
    term_blocks: np.ndarray
    block_ranges: np.ndarray
    block_maxima: np.ndarray
    block_postings: np.ndarray
    # A posting is encoded as block id * BLOCK_SIZE + the entry's position in the block's range.
    postings: np.ndarray
    weights: np.ndarray
    # Deferred terms are stored per entry and have no postings.
    deferred_share: float
    deferred_offsets: np.ndarray
    deferred_terms: np.ndarray
    deferred_weights: np.ndarray


def word_score_fractions(entries: WordHashes, stats: CorpusStats) -> np.ndarray:
    """Return each word's fraction of its entry's score. A term's occurrences split its weight."""
    *_, weights, word_to_pair = _compute_term_weights(entries, stats)
    return (weights / np.bincount(word_to_pair))[word_to_pair]


def build_index(
    entries: WordHashes,
    stats: CorpusStats,
    deferred_share: float = 0.0,
    boosts: np.ndarray | None = None,
) -> InvertedIndex:
    """Build an index of non-empty entries that supports thresholds above ``deferred_share``.

    An entry's scores are multiplied by its boost, which lowers the threshold for that entry only.
    """
    terms, pairs, doc_freqs, weights, _ = _compute_term_weights(entries, stats)
    term_ids = pairs >> 32
    entry_ids = pairs & 0xFFFFFFFF

    freq_order = np.lexsort((-doc_freqs, entry_ids))
    # Each entry's weights sum to 1, so subtracting the entry id gives a per-entry cumulative sum.
    cum_weights = np.cumsum(weights[freq_order]) - entry_ids[freq_order]
    if boosts is not None:
        weights = weights * boosts[entry_ids]
        cum_weights = cum_weights * boosts[entry_ids[freq_order]]
    deferred = freq_order[cum_weights < deferred_share]
    indexed = np.delete(np.arange(len(pairs)), deferred)

    block_postings = run_offsets(pairs[indexed] // BLOCK_SIZE)
    block_starts = indexed[block_postings[:-1]]
    return InvertedIndex(
        terms=terms,
        term_blocks=lengths_to_offsets(
            np.bincount(term_ids[block_starts], minlength=len(terms))
        ),
        block_ranges=entry_ids[block_starts] // BLOCK_SIZE,
        block_maxima=np.maximum.reduceat(weights[indexed], block_postings[:-1]),
        block_postings=block_postings,
        postings=lengths_to_segment_ids(np.diff(block_postings)) * BLOCK_SIZE
        + entry_ids[indexed] % BLOCK_SIZE,
        weights=weights[indexed],
        deferred_share=np.bincount(entry_ids[deferred], weights[deferred]).max(
            initial=0
        ),
        deferred_offsets=lengths_to_offsets(
            np.bincount(entry_ids[deferred], minlength=len(entries.lengths))
        ),
        deferred_terms=term_ids[deferred],
        deferred_weights=weights[deferred],
    )


def search(
    index: InvertedIndex, queries: np.ndarray, terms: np.ndarray, threshold: float
) -> Iterator[Hits]:
    """Find all entries that score at least ``threshold`` for a batch of queries.

    Query ``queries[i]`` contains the term ``index.terms[terms[i]]``. The pairs must be distinct
    and sorted by query.
    """
    if threshold <= index.deferred_share > 0:
        raise ValueError("The threshold must be above the share that the index defers.")
    query_terms = np.sort(queries << 32 | terms, kind="stable")
    num_ranges = int(index.block_ranges.max()) + 1
    wand_threshold = threshold - index.deferred_share - _EPSILON
    for lanes, blocks in _iter_candidate_blocks(
        index, queries, terms, num_ranges, wand_threshold
    ):
        lanes, positions, scores = map(
            np.concatenate, zip(*_wand(index, lanes, blocks, wand_threshold))
        )
        query_ids = lanes // num_ranges
        entry_ids = lanes % num_ranges * BLOCK_SIZE + positions

        starts = index.deferred_offsets[entry_ids]
        counts = index.deferred_offsets[entry_ids + 1] - starts
        deferred = concat_ranges(starts, counts)
        in_query = (
            find(
                query_terms,
                np.repeat(query_ids, counts) << 32 | index.deferred_terms[deferred],
            )
            >= 0
        )
        scores += segment_sums(
            index.deferred_weights[deferred] * in_query, lengths_to_offsets(counts)
        )
        is_hit = scores >= threshold - _EPSILON
        yield Hits(query_ids[is_hit], entry_ids[is_hit], scores[is_hit])


def _compute_term_weights(
    entries: WordHashes, stats: CorpusStats
) -> tuple[np.ndarray, ...]:
    """Compute BM25 weights, normalized to sum to 1 per entry.

    Returns the distinct terms, the term-entry pairs, each pair's document frequency and weight,
    and each word's pair index.
    """
    terms, term_ids = np.unique(entries.hashes, return_inverse=True)
    pairs, word_to_pair = np.unique(
        term_ids << 32 | entries.owners, return_inverse=True
    )
    term_ids = pairs >> 32
    entry_ids = pairs & 0xFFFFFFFF
    term_freqs = np.bincount(word_to_pair)

    doc_freqs = stats.frequencies[find(stats.terms, terms)][term_ids]
    idf = np.log1p((stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
    relative_lengths = entries.lengths[entry_ids] / stats.mean_length
    weights = (
        idf * term_freqs * (K1 + 1) / (term_freqs + K1 * (1 - B + B * relative_lengths))
    )
    return (
        terms,
        pairs,
        doc_freqs,
        weights / np.bincount(entry_ids, weights)[entry_ids],
        word_to_pair,
    )


def _iter_candidate_blocks(
    index: InvertedIndex,
    queries: np.ndarray,
    terms: np.ndarray,
    num_ranges: int,
    threshold: float,
) -> Iterator[np.ndarray]:
    """Yield batches of lanes and their blocks. A lane pairs one query with one range of entries.

    Lanes whose block maxima sum to less than the threshold are pruned without reading their
    postings.
    """
    pending, num_cursors = [], 0
    for start, end in pairwise(
        run_offsets(queries // max(_LANES_PER_BATCH // num_ranges, 1))
    ):
        first_blocks = index.term_blocks[terms[start:end]]
        counts = index.term_blocks[terms[start:end] + 1] - first_blocks
        blocks = concat_ranges(first_blocks, counts)
        lanes = np.repeat((queries[start:end] - queries[start]) * num_ranges, counts)
        lanes += index.block_ranges[blocks]
        is_candidate = (
            np.bincount(lanes, index.block_maxima[blocks])[lanes] >= threshold
        )
        pending.append(
            [lanes[is_candidate] + queries[start] * num_ranges, blocks[is_candidate]]
        )
        num_cursors += is_candidate.sum()
        if num_cursors >= _CURSORS_PER_BATCH or num_cursors and end == len(queries):
            yield np.hstack(pending)
            pending, num_cursors = [], 0


def _wand(
    index: InvertedIndex, lanes: np.ndarray, blocks: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run WAND vectorized across all lanes, with one cursor per block in each lane.

    The pivot is the first entry at which the cursors' cumulative block maxima reach the threshold.
    It is scored if no cursor is behind it; otherwise the trailing cursors advance to it.
    """
    cursors = index.block_postings[blocks]
    while len(lanes):
        order = np.argsort(lanes * BLOCK_SIZE + index.postings[cursors] % BLOCK_SIZE)
        lanes = lanes[order]
        blocks = blocks[order]
        cursors = cursors[order]
        positions = index.postings[cursors] % BLOCK_SIZE
        offsets = run_offsets(lanes)
        starts = offsets[:-1]
        cursor_to_lane = lengths_to_segment_ids(np.diff(offsets))

        maxima = index.block_maxima[blocks]
        upper_bounds = np.cumsum(maxima)
        upper_bounds -= (upper_bounds[starts] - maxima[starts])[cursor_to_lane]
        pivots = np.minimum.reduceat(
            np.where(upper_bounds >= threshold, positions, BLOCK_SIZE), starts
        )

        is_aligned = positions[starts] == pivots
        scores = np.add.reduceat(
            index.weights[cursors] * (positions == pivots[cursor_to_lane]), starts
        )
        is_hit = is_aligned & (scores >= threshold)
        yield lanes[starts[is_hit]], pivots[is_hit], scores[is_hit]

        targets = np.maximum((pivots + is_aligned)[cursor_to_lane], positions)
        last_positions = (
            index.postings[index.block_postings[blocks + 1] - 1] % BLOCK_SIZE
        )
        is_active = targets <= last_positions
        lanes = lanes[is_active]
        blocks = blocks[is_active]
        cursors = np.searchsorted(
            index.postings, blocks * BLOCK_SIZE + targets[is_active]
        )
