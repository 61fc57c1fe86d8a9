"""BagMinHash signatures for multisets of word shingles.

Based on Ertl, "BagMinHash: minwise hashing algorithm for weighted sets" (2018). Each unit of an
element's weight drives a Poisson process whose points are assigned to random signature components,
and each component keeps its earliest point. The probability that two bags match in a component
then equals their weighted Jaccard similarity.

To avoid iterating over every unit, a range of units is modeled as one process with their combined
rate, and is bisected only if it yields a point early enough to affect the signature. The top-level
ranges are (0, 1], (1, 2], (2, 4], (4, 8] and so on, so the common weight of 1 needs no splitting.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pricewright.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from pricewright.llm.words import WordHashes, is_visible, ngrams, split_words

# Pack the text's batch index and the shingle hash into 64 bits to count all shingles in one sort.
_SHINGLE_BITS = 50
_UNSET = np.uint64(2**64 - 1)
_LOW_32_MASK = np.uint64(2**32 - 1)
_POINTS_PER_BATCH = 1 << 15


class WeightedBags(NamedTuple):
    """Distinct elements and their integer weights. Bag ``i`` starts at ``offsets[i]``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return segment_sums(self.weights, self.offsets)

    def digests(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each bag. Equal bags have equal hashes."""
        element_hashes = mix64(
            mix64(self.elements + np.uint64(seed)) + self.weights.astype(np.uint64)
        )
        return segment_sums(element_hashes, self.offsets)

    def as_sets(self) -> WordHashes:
        """Expand bags into sets with a distinct hash per occurrence, preserving their overlap."""
        occurrence_ids = concat_ranges(0, self.weights).astype(np.uint64)
        return WordHashes(
            np.repeat(self.elements, self.weights) ^ mix64(occurrence_ids),
            lengths_to_offsets(self.sizes),
        )


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> WeightedBags:
    """Count the shingles of each text in a slice. A text shorter than a shingle counts as one."""
    shingles = ngrams(split_words(texts, is_visible), shingle_words, keep_short=True)
    bag_ids = shingles.owners.astype(np.uint64)
    keys = np.sort(bag_ids << _SHINGLE_BITS | shingles.hashes >> 64 - _SHINGLE_BITS)
    key_offsets = run_offsets(keys)
    elements = keys[key_offsets[:-1]] & np.uint64(2**_SHINGLE_BITS - 1)
    return WeightedBags(
        elements, np.diff(key_offsets), np.searchsorted(key_offsets, shingles.offsets)
    )


def compute_signatures(
    bags: WeightedBags, num_hashes: int, seed: int = 0
) -> np.ndarray:
    """Return ``num_hashes`` components per bag, each the 32-bit tag of its earliest point.

    Points are sampled up to a time horizon by which most bags have filled every component.
    Incomplete bags are retried with double the horizon, which replays the same points and adds more.
    """
    sizes = bags.sizes
    bag_ids = lengths_to_segment_ids(np.diff(bags.offsets))
    states = mix64(bags.elements ^ mix64(np.array([seed + 1], np.uint64)))
    min_points = np.full((len(sizes), num_hashes), _UNSET)
    horizons = num_hashes * (math.log(num_hashes) + 2.5) / np.maximum(sizes, 1)
    is_incomplete = sizes > 0
    while is_incomplete.any():
        pending = is_incomplete[bag_ids]
        units = _find_units_before_horizon(
            bag_ids[pending], states[pending], bags.weights[pending], horizons
        )
        _draw_points(min_points, *units, horizons)
        is_incomplete &= (min_points == _UNSET).any(axis=1)
        horizons *= 2
    return min_points & _LOW_32_MASK


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature together with its band index."""
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for band_rows in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys + band_rows)
    return keys


def _exponential_wait_times(random_bits: np.ndarray) -> np.ndarray:
    """Convert the high 32 bits of random values to exponential waiting times with rate 1."""
    return -np.log(((random_bits >> 32).astype(np.float64) + 0.5) / 2**32)


def _find_units_before_horizon(
    bag_ids: np.ndarray, states: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the bag ID, RNG state and first arrival time of units with a point before the horizon.

    A range's earliest point is equally likely to be in either half. The other half has no arrivals
    yet, so its memoryless process restarts from that time.
    """
    num_levels = np.frexp(weights - 1)[1] + 1
    levels = concat_ranges(0, num_levels)
    bag_ids, states, weights = (
        np.repeat(array, num_levels) for array in (bag_ids, states, weights)
    )
    lower_bounds = 1 << levels >> 1
    # Number of units covered by the element's weight, counted from the range's lower bound.
    covered = weights - lower_bounds
    widths = np.maximum(lower_bounds, 1)
    states = mix64(states + levels.astype(np.uint64))
    times = _exponential_wait_times(states) / widths

    units = []
    while len(bag_ids):
        is_active = (covered > 0) & (times <= horizons[bag_ids])
        is_leaf = is_active & (widths == 1)
        to_split = is_active & (widths > 1)
        units.append((bag_ids[is_leaf], states[is_leaf], times[is_leaf]))
        bag_ids, states, times, covered = (
            bag_ids[to_split],
            states[to_split],
            times[to_split],
            covered[to_split],
        )
        widths = widths[to_split] // 2
        in_lower_half = (states & 1).astype(bool)
        lower_states = mix64(states + np.uint64(1))
        upper_states = mix64(states + np.uint64(2))
        next_times = (
            times + _exponential_wait_times(mix64(states + np.uint64(3))) / widths
        )
        times = np.where(
            in_lower_half, [times, next_times], [next_times, times]
        ).ravel()
        states, covered = (
            np.r_[lower_states, upper_states],
            np.r_[covered, covered - widths],
        )
        bag_ids, widths = np.tile(bag_ids, 2), np.tile(widths, 2)
    return [np.concatenate(parts) for parts in zip(*units)]


def _draw_points(
    min_points: np.ndarray,
    bag_ids: np.ndarray,
    states: np.ndarray,
    times: np.ndarray,
    horizons: np.ndarray,
) -> None:
    """Sample points up to the horizon, updating each component's earliest time and tag in place."""
    num_hashes = min_points.shape[1]
    while len(bag_ids):
        steps = min(max(_POINTS_PER_BATCH // len(bag_ids), 1), num_hashes)
        next_states = (
            states + GOLDEN_GAMMA * np.arange(1, steps + 1, dtype=np.uint64)[:, None]
        )
        random_bits = mix64(next_states)
        arrival_times = np.vstack([times, _exponential_wait_times(random_bits)])
        for step in range(steps):
            arrival_times[step + 1] += arrival_times[step]

        unit_horizons = horizons[bag_ids]
        tags = random_bits & _LOW_32_MASK
        components = bag_ids * num_hashes + (tags * np.uint64(num_hashes) >> 32).astype(
            np.int64
        )
        points = arrival_times[:-1].view(np.uint64) & ~_LOW_32_MASK | tags
        points[arrival_times[:-1] > unit_horizons] = _UNSET
        np.minimum.at(min_points.reshape(-1), components.ravel(), points.ravel())

        active = np.flatnonzero(arrival_times[-1] <= unit_horizons)
        bag_ids = bag_ids[active]
        states = next_states[-1, active]
        times = arrival_times[-1, active]
