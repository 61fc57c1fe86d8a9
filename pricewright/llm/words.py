"""Tokenize batches of texts into 64-bit hashes of words and word n-grams."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricewright.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64


class WordHashes(NamedTuple):
    """Flattened hashes for a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return lengths_to_segment_ids(self.lengths)

    def of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]


def is_alphanumeric(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def is_visible(character: str) -> bool:
    return not character.isspace()


def split_words(
    texts: pa.Array, is_word_char: Callable[[str], bool] = is_alphanumeric
) -> WordHashes:
    """Split valid, non-null texts into words and hash them case-insensitively.

    A word is a maximal run of characters that satisfy ``is_word_char``.
    """
    return split_words_with_prefixes(texts, is_word_char)[0]


def split_words_with_prefixes(
    texts: pa.Array, is_word_char: Callable[[str], bool] = is_alphanumeric
) -> tuple[WordHashes, np.ndarray]:
    """Like `split_words`, but also return each word's first eight bytes as a little-endian integer."""
    casefolded = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    # A sharp s uppercases to "SS", so lowercasing alone would not make the two forms match.
    casefolded = [text.replace("ß".encode(), b"ss") for text in casefolded]
    data = b" ".join([b"", *casefolded, b" " * 8])
    u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    word_mask = _word_byte_mask(data, u64_view, is_word_char)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = boundaries[::2].copy()
    sizes = boundaries[1::2] - boundaries[::2]

    prefixes = u64_view[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(prefixes + GOLDEN_GAMMA)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        chunks = (
            u64_view[starts[pending] + offset]
            & _PREFIX_MASKS[np.minimum(sizes[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunks)
        pending = pending[sizes[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])

    text_starts = lengths_to_offsets(
        np.array([len(text) + 1 for text in casefolded], np.int64)
    )
    return WordHashes(hashes, np.searchsorted(starts, text_starts)), prefixes


def ngrams(words: WordHashes, n: int, keep_short: bool = False) -> WordHashes:
    """Hash each text's word n-grams. ``keep_short`` pads shorter, non-empty texts to one n-gram."""
    hashes, lengths = words.hashes, words.lengths
    if keep_short:
        padding = np.where(lengths > 0, np.maximum(n - lengths, 0), 0)
        hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
        lengths = lengths + padding
    ngram_counts = np.maximum(lengths - n + 1, 0)
    ngram_starts = concat_ranges(lengths_to_offsets(lengths)[:-1], ngram_counts)
    return WordHashes(
        window_hashes(hashes, n)[ngram_starts], lengths_to_offsets(ngram_counts)
    )


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive hashes."""
    num_windows = max(len(hashes) - n + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, n):
        windows *= GOLDEN_GAMMA
        windows += hashes[offset : offset + num_windows]
    return mix64(windows)


def _word_byte_mask(
    data: bytes, u64_view: np.ndarray, is_word_char: Callable[[str], bool]
) -> np.ndarray:
    """Return a mask of the bytes that belong to words, checking each distinct character only once."""
    lookup_table = bytes(byte >= 0x80 or is_word_char(chr(byte)) for byte in range(256))
    word_mask = np.frombuffer(bytearray(data.translate(lookup_table)), bool)
    byte_values = np.frombuffer(data, np.uint8)
    lead_offsets = np.flatnonzero(byte_values >= 0xC0)
    char_sizes = (
        2 + (byte_values[lead_offsets] >= 0xE0) + (byte_values[lead_offsets] >= 0xF0)
    )
    multibyte_chars = u64_view[lead_offsets] & _PREFIX_MASKS[char_sizes]
    separators = [
        code
        for code in np.unique(multibyte_chars).tolist()
        if not is_word_char(code.to_bytes(4, "little").rstrip(b"\0").decode())
    ]
    is_separator = np.isin(multibyte_chars, np.array(separators, np.uint64))
    word_mask[concat_ranges(lead_offsets[is_separator], char_sizes[is_separator])] = (
        False
    )
    return word_mask
