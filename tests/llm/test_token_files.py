"""Tests for encoding, the indexed token store, and token counts over flat files."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricewright.llm import queries
from pricewright.llm.encoding import (
    TokenizerConfig,
    WordwiseEncoder,
    tokenizer_file,
    write_shards,
)
from pricewright.llm.perfect_hash import build_perfect_hash
from pricewright.llm.token_counts import count_tokens, list_token_files
from pricewright.llm.token_store import TokenStore, write_token_store
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    data_dir,
    documents,
    generate_text,
    table,
)
from tests.support.snapshot import create_df

PIECES = st.one_of(
    st.characters(codec="utf-8"),
    st.sampled_from(
        [*" \t\n\r\x0b\x0c\x1c\x85\xa0\u0301Σİ'.7", "'s", "The", "<|endoftext|>"]
    ),
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.lists(PIECES).map("".join), min_size=1, max_size=3), max_size=4
    )
)
def test_wordwise_encoding_matches_full_text_encoding(tokenizer, batches):
    small_cache_encoder = WordwiseEncoder(tokenizer, "<u2", max_bytes=100)
    for texts in batches:
        ids, lengths = small_cache_encoder.encode(pa.array(texts))
        expected = [reference_token_ids(tokenizer, text) for text in texts]
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


@pytest.mark.parametrize("keys", [0, 1, 2, 64, 20_000])
def test_hash_function_is_minimal_and_perfect(keys):
    high = np.arange(keys, dtype=np.uint64) // 2
    low = np.arange(keys, dtype=np.uint64) % 2
    perfect_hash = build_perfect_hash(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(keys))
    assert 64 * len(perfect_hash.words) <= 4 * keys + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="not distinct"):
        build_perfect_hash(np.ones(2, np.uint64), np.ones(2, np.uint64))


def test_stored_token_ids_match_tokenizer_output(spark, tokenizer):
    expected, start = [], 0
    for row in sorted(table("documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*reference_token_ids(tokenizer, row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids), 0))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, data_dir()).collect()))
        == expected
    )


def test_edge_case_rows_round_trip_by_key_and_as_raw_files(
    spark, tmp_path, small_pieces
):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    path = str(tmp_path / "the store")
    rows = [*EDGE_CASE_DOCUMENTS, *((n, generate_text(n, 9)) for n in range(-30, 0))]
    expected = {}
    copy_counts = Counter()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] or -99, row[1])):
        expected[doc_id, copy_counts[doc_id]] = [
            *reference_token_ids(tokenizer, text),
            70_000,
        ]
        copy_counts[doc_id] += 1

    write_token_store(
        documents(spark, rows),
        path,
        TokenizerConfig(tokenizer_path, 70_000),
        keys_per_part=2,
    )

    store = TokenStore.open(path)
    shards = [np.fromfile(shard, "<u4") for shard in sorted(Path(path).glob("*.bin"))]
    assert len(shards) > 1 and np.concatenate(shards).tolist() == sum(
        expected.values(), []
    )
    assert (store.documents, store.tokens) == (len(rows), sum(map(len, shards)))
    assert {key: store.get(*key).tolist() for key in expected} == expected
    assert all(store.get(missing_id) is None for missing_id in range(100, 300))
    lookup_keys = store.keys(spark).union(
        create_df(spark, "id bigint, copy int", [(100, 0), (5, 3)])
    )
    assert {
        (row.id, row.copy): row.token_ids for row in store.fetch(lookup_keys).collect()
    } == expected


@pytest.mark.parametrize("hot_id", [7, None])
def test_skewed_id_is_distributed_across_shards(spark, tmp_path, tokenizer, hot_id):
    texts = sorted(generate_text(n // 2, 12) for n in range(400))
    rows = [
        *((hot_id, text, "a") for text in texts[::-1]),
        (3, "before", "a"),
        (9, "after", "a"),
    ]
    config = TokenizerConfig(tokenizer_file(queries.TOKENIZER), 1)

    store = write_token_store(
        documents(spark, rows), str(tmp_path / "store"), config, shard_text_bytes=3000
    )

    actual = sorted(store.fetch(store.keys(spark)).collect(), key=lambda row: row.start)
    assert max(Counter(row.shard for row in actual).values()) < len(rows) / 4
    assert [(row.copy, row.token_ids) for row in actual if row.id == hot_id] == [
        (copy, [*reference_token_ids(tokenizer, text), 1])
        for copy, text in enumerate(texts)
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "store")
    assert queries.store_and_read_back(documents(spark, []), path).isEmpty()
    assert TokenStore.open(path).get(1) is None
    with pytest.raises(FileExistsError):
        queries.store_and_read_back(documents(spark, []), path)


def test_shard_writes_are_idempotent(spark, tmp_path):
    texts = create_df(
        spark, "id bigint, text string", [(n, generate_text(n, 20)) for n in range(20)]
    )
    written = write_shards(
        texts, str(tmp_path), TokenizerConfig(tokenizer_file(queries.TOKENIZER), 1)
    )
    attempts = [
        (written.collect(), {p: p.read_bytes() for p in tmp_path.iterdir()})
        for _ in "ab"
    ]
    assert attempts[0] == attempts[1]


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 1 << 20)]
)
def test_token_counts_are_independent_of_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    rng, eos_id = random.Random(0), 257
    files = {
        "random 100%": rng.choices([eos_id, 1, 256, 9], k=200),
        "long": [5] * 100 + [eos_id, eos_id] + [5] * 5 + [eos_id] + [5] * 60,
        "only_ends": [eos_id] * 14,
        "no_end": [5] * 15,
        "empty": [],
    }
    expected = []
    for name, ids in files.items():
        (tmp_path / f"{name}.bin").write_bytes(np.array(ids, dtype).tobytes() + b"\x01")
        *terminated, tail = "".join(
            " " if token_id == eos_id else "x" for token_id in ids
        ).split(" ")
        start = 0
        for position, text in enumerate(terminated + [tail] * bool(tail)):
            expected.append(
                (name, position, start, len(text), position < len(terminated))
            )
            start += len(text) + 1
    file_rows = [*map(tuple, list_token_files(spark, str(tmp_path)).collect())] * 2
    listing = documents(
        spark, [*file_rows, (None, 8), ("gone", None)], "path string, length bigint"
    )

    actual = count_tokens(listing, eos_id, dtype, block_tokens).collect()

    assert sorted((Path(row.path).stem, *row[1:]) for row in actual) == sorted(expected)


def test_token_counts_are_empty_for_empty_directory(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), 0).isEmpty()
