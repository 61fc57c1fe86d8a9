"""Tests for word splitting and hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm.words import is_visible, ngrams, split_words
from tests.llm.support import plain_words

PIECES = st.sampled_from([*"aAbB1 \n.,éÉß中😀\u00a0\u0301—", "a" * 7, "b" * 61])
TEXTS = st.lists(st.lists(PIECES).map("".join), max_size=5)


def assert_hashes_match_words(actual, expected):
    """Assert that word counts match and that distinct words map one-to-one to hashes."""
    assert actual.lengths.tolist() == [len(doc) for doc in expected]
    words = [word for doc in expected for word in doc]
    hashes = actual.hashes.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_are_runs_of_letters_or_visible_characters(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    assert_hashes_match_words(split_words(array), [plain_words(text) for text in texts])
    whitespace_tokens = [text.lower().replace("ß", "ss").split() for text in texts]
    assert_hashes_match_words(split_words(array, is_visible), whitespace_tokens)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_ngrams_do_not_cross_document_boundaries(texts, n):
    words = split_words(pa.array(texts, pa.string()))
    tokenized_docs = list(map(plain_words, texts))
    expected = [
        [tuple(doc[i : i + n]) for i in range(len(doc) - n + 1)]
        for doc in tokenized_docs
    ]
    assert_hashes_match_words(ngrams(words, n), expected)
    expected_with_short = [
        doc_ngrams or [tuple(doc)] * bool(doc)
        for doc_ngrams, doc in zip(expected, tokenized_docs)
    ]
    assert_hashes_match_words(ngrams(words, n, keep_short=True), expected_with_short)
