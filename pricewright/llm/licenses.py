"""License text and notice detection using the Dice coefficient of word bigrams.

A license is rarely the whole document, so templates are compared with passages. Two sets can have
a coefficient of at least t only if the smaller is at least t / (2 - t) times the size of the larger.
This bound prunes templates that share too few bigrams with a text, and limits the passages to score
for the remaining ones. A matching passage also has at most (2 - 2t) / t times the template's size
in distinct non-template bigrams, so the text is split into segments at any gap that has more.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, get

from pricewright.llm.arrays import (
    find,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    slice_batches,
)
from pricewright.llm.frames import text_or_empty
from pricewright.llm.license_templates import LicenseTemplate, default_templates
from pricewright.llm.words import WordHashes, ngrams, split_words

DEFAULT_THRESHOLD = 0.85

# Spelling variants, mapped to the canonical form used for matching.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
}

_CELLS_PER_BATCH = 1 << 14
_EPSILON = 1e-9
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "at_word": pa.int64(),
        "words": pa.int64(),
    }
)


class Match(NamedTuple):
    license: str
    dice: float
    at_word: int
    words: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, its primary ``license`` and ``dice`` score, and all ``matches``.

    A match is a passage of ``words`` words starting at ``at_word`` whose Dice coefficient with a
    template is at least ``threshold``. Matching ignores case, punctuation, line breaks and British
    spelling. Overlaps are resolved by highest score, then longest passage, earliest position and
    license name. Matches are sorted longest first, then by position; the first is the primary one.

    A text with no match, including a null or empty text, gets a null license and an empty list.
    Each row is scanned independently and in full, so ids may be null or duplicated. Empty input
    produces empty output, and other columns are ignored.
    """
    matcher = LicenseMatcher(
        default_templates() if templates is None else templates, threshold
    )

    @arrow_udf(
        "array<struct<license: string, dice: double, at_word: bigint, words: bigint>>"
    )
    def match_licenses(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            [m for batch in batches for m in matcher.scan(batch["text"])],
            pa.list_(_MATCH_TYPE),
        )

    matches = match_licenses(text_or_empty(text_column)).alias("matches")
    primary_match = get("matches", 0)
    return docs.select(col(id_column).alias("id"), matches).select(
        col("id").alias(id_column),
        primary_match["license"].alias("license"),
        primary_match["dice"].alias("dice"),
        "matches",
    )


class LicenseMatcher:
    """Matches texts against template bigram sets, using a bigram-to-template inverted index."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._threshold = threshold - _EPSILON
        self._size_ratio = self._threshold / (2 - self._threshold)
        self._licenses = [template.license for template in templates]
        bigrams = _bigrams(
            pa.array([template.text for template in templates], pa.string())
        )
        self._vocabulary, bigram_ids = np.unique(bigrams.hashes, return_inverse=True)
        self._sets = [
            np.unique(ids) for ids in np.split(bigram_ids, bigrams.offsets[1:])[:-1]
        ]
        self._sizes = np.array([len(ids) for ids in self._sets], np.int64)
        postings = np.unique(bigram_ids << 32 | bigrams.owners)
        self._holders = postings & 0xFFFFFFFF
        self._holder_offsets = run_offsets(postings >> 32)

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        """Return the non-overlapping matches for each text, longest first."""
        bigrams = _bigrams(texts)
        bigram_ids = find(self._vocabulary, bigrams.hashes)
        known_positions = np.flatnonzero(bigram_ids >= 0)
        bounds = np.searchsorted(known_positions, bigrams.offsets)

        matches_by_text = [[] for _ in range(len(texts))]
        for text_id, template_id in self._candidates(
            bigram_ids[known_positions], np.diff(bounds)
        ):
            name = self._licenses[template_id]
            template_size = self._sizes[template_id]
            positions = known_positions[bounds[text_id] : bounds[text_id + 1]]
            positions = positions[
                np.isin(bigram_ids[positions], self._sets[template_id])
            ]
            for segment in self._stretches(bigrams.hashes, positions, template_size):
                for dice, first, last in self._passages(
                    bigrams.hashes, segment, template_size
                ):
                    at_word = int(first - bigrams.offsets[text_id])
                    matches_by_text[text_id].append(
                        Match(name, dice, at_word, last - first + 2)
                    )
        return [_remove_overlaps(matches) for matches in matches_by_text]

    def _candidates(
        self, bigram_ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the (text, template) index pairs that share enough distinct bigrams to match."""
        distinct = np.unique(lengths_to_segment_ids(lengths) << 32 | bigram_ids)
        text_ids = distinct >> 32
        bigram_ids = distinct & 0xFFFFFFFF
        counts = np.diff(self._holder_offsets)[bigram_ids]
        template_ids = self._holders[
            concat_ranges(self._holder_offsets[bigram_ids], counts)
        ]
        text_ids = np.repeat(text_ids, counts)
        min_overlap = self._size_ratio * self._sizes
        long_enough = lengths[text_ids] >= min_overlap[template_ids]
        pairs, overlap = np.unique(
            text_ids[long_enough] << 32 | template_ids[long_enough], return_counts=True
        )
        pairs = pairs[overlap >= min_overlap[pairs & 0xFFFFFFFF]]
        return zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())

    def _stretches(
        self, hashes: np.ndarray, positions: np.ndarray, template_size: int
    ) -> list[np.ndarray]:
        """Split the positions of a template's bigrams into segments at gaps no match can span."""
        max_unmatched = int(template_size * (2 - 2 * self._threshold) / self._threshold)

        def exceeds_max_unmatched(gap: np.ndarray) -> bool:
            # Check a prefix first: for a long gap, it nearly always exceeds the limit already.
            return any(
                len(set(part.tolist())) > max_unmatched
                for part in (gap[: 2 * max_unmatched + 2], gap)
            )

        wide_gaps = np.flatnonzero(np.diff(positions) - 1 > max_unmatched) + 1
        splits = [
            i
            for i in wide_gaps
            if exceeds_max_unmatched(hashes[positions[i - 1] + 1 : positions[i]])
        ]
        return [
            segment
            for segment in np.split(positions, splits)
            if len(segment) >= self._size_ratio * template_size
        ]

    def _passages(
        self, hashes: np.ndarray, positions: np.ndarray, template_size: int
    ) -> Iterator[tuple[float, int, int]]:
        """Yield the best passage starting at each template bigram, if it meets the threshold."""
        origin = int(positions[0])
        segment = hashes[positions[0] : positions[-1] + 1]
        # Append a sentinel for positions past the segment. It never counts as a new bigram.
        previous = np.append(_previous_occurrences(segment), len(segment))
        in_template = np.zeros(len(previous), bool)
        in_template[positions - origin] = True
        is_last = in_template.copy()
        is_last[previous[previous >= 0]] = False
        remaining = is_last[::-1].cumsum()[::-1]
        starts = np.flatnonzero(
            in_template & (remaining >= self._size_ratio * template_size)
        )

        # Repeated bigrams do not grow a passage's set, so passage length is unbounded. Double the
        # window for starts whose score could still improve with the remaining distinct bigrams.
        window_size = 2 * int(template_size / self._size_ratio)
        while len(starts):
            window_offsets = np.arange(min(window_size, len(segment)))
            pending_starts = []
            batch_size = max(_CELLS_PER_BATCH // len(window_offsets), 1)
            for batch_offset in range(0, len(starts), batch_size):
                batch_starts = starts[batch_offset : batch_offset + batch_size]
                indices = np.minimum(
                    batch_starts[:, None] + window_offsets, len(segment)
                )
                is_new = previous[indices] < batch_starts[:, None]
                overlap = (is_new & in_template[indices]).cumsum(axis=1)
                distinct = is_new.cumsum(axis=1)
                dice = 2 * overlap / (distinct + template_size)
                best_dice = dice.max(axis=1)
                unmatched = distinct[:, -1] - overlap[:, -1]
                upper_bound = (
                    2
                    * remaining[batch_starts]
                    / (remaining[batch_starts] + unmatched + template_size)
                )
                can_improve = (upper_bound > best_dice) & (
                    upper_bound >= self._threshold
                )
                pending_starts.append(batch_starts[can_improve])
                for row in np.flatnonzero(
                    ~can_improve & (best_dice >= self._threshold)
                ):
                    first = origin + int(batch_starts[row])
                    yield float(best_dice[row]), first, first + int(dice[row].argmax())
            starts = np.concatenate(pending_starts)
            window_size = 2 * window_size


def _previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    previous = np.full(len(values), -1)
    repeats = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    previous[order[repeats + 1]] = order[repeats]
    return previous


def _bigrams(texts: pa.Array) -> WordHashes:
    words = split_words(texts)
    for pair in SPELLING_VARIANTS.items():
        variant, canonical = split_words(pa.array(pair)).hashes
        words.hashes[words.hashes == variant] = canonical
    return ngrams(words, 2)


def _remove_overlaps(matches: list[Match]) -> list[Match]:
    """Resolve overlaps in favor of the highest score, and return the matches longest first."""
    selected, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.dice, -m.words, m.at_word, m.license)
    ):
        span = range(match.at_word, match.at_word + match.words)
        if covered_positions.isdisjoint(span):
            selected.append(match)
            covered_positions.update(span)
    return sorted(selected, key=lambda match: (-match.words, match.at_word))
