"""Tests for BM25 retrieval and benchmark decontamination, using synthetic benchmark items."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import bm25, queries
from pricewright.llm.arrays import find
from pricewright.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from pricewright.llm.words import split_words
from tests.llm import support
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    plain_words,
    generate_text,
)
from tests.support.snapshot import create_df

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def hash_texts(texts):
    return split_words(pa.array(map(" ".join, texts)))


def build_test_index(entries, deferred_share):
    terms, doc_freqs = np.unique(
        hash_texts(map(set, entries)).hashes, return_counts=True
    )
    mean_length = np.mean([len(entry) for entry in entries])
    stats = bm25.CorpusStats(len(entries), mean_length, terms, doc_freqs)
    return bm25.build_index(hash_texts(entries), stats, deferred_share)


@pytest.mark.parametrize("deferred", [0, 0.6, 0.99])
@pytest.mark.parametrize("threshold", [0.05, 0.2, 0.5, 1])
def test_block_max_wand_matches_exhaustive_scoring(threshold, deferred):
    entries = [generate_text(n, 3 + n % 20).split() for n in range(150)]
    passages = [
        generate_text(-n, 100).split() + entries[n][: n % 25] for n in range(1, 120)
    ]
    doc_freqs = Counter(word for entry in entries for word in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(entry) / mean_length)
        weights = {
            word: math.log(1 + (150.5 - doc_freqs[word]) / (doc_freqs[word] + 0.5))
            * tf
            / (tf + length_norm)
            for word, tf in Counter(entry).items()
        }
        for query_id, passage in enumerate(passages):
            relative_score = sum(weights.get(word, 0) for word in set(passage)) / sum(
                weights.values()
            )
            if relative_score >= threshold - 1e-9:
                expected[query_id, entry_id] = relative_score

    index = build_test_index(entries, deferred * threshold)
    query_terms = hash_texts(set(passage) & doc_freqs.keys() for passage in passages)
    hits = bm25.search(
        index, query_terms.owners, find(index.terms, query_terms.hashes), threshold
    )
    actual = [
        ((query_id, entry_id), score)
        for batch in hits
        for query_id, entry_id, score in zip(*batch)
    ]
    assert len(actual) == len(expected) > 0 and dict(actual) == pytest.approx(expected)


def test_term_in_every_entry_has_no_posting_blocks():
    index = build_test_index(
        [["which", *generate_text(n, 30).split()] for n in range(2000)],
        deferred_share=0.25,
    )
    [term] = find(index.terms, hash_texts([["which"]]).hashes)
    assert np.diff(index.term_blocks)[term] == 0
    assert not list(bm25.search(index, np.array([0]), np.array([term]), 0.45))
    with pytest.raises(ValueError, match="defers"):
        list(bm25.search(index, np.array([0]), np.array([term]), 0.2))


def test_query_matches_substring_search(spark):
    def normalize_text(row):
        return f" {' '.join(plain_words(row['text']))} "

    items = {row["item_id"]: normalize_text(row) for row in support.table("benchmark")}
    texts = {row["doc_id"]: normalize_text(row) for row in support.table("documents")}
    actual = queries.benchmark_contamination(spark, support.data_dir()).collect()
    assert {row.doc_id: [leak.item_id for leak in row.leaks] for row in actual} == {
        doc_id: [n for n in sorted(items) if items[n] in text]
        for doc_id, text in texts.items()
    }
    assert all(row.contaminated == bool(row.leaks) for row in actual)


@pytest.mark.parametrize("index_words", [2_000_000, 200])
def test_verifies_question_and_answer_overlap_for_any_shard_count(spark, index_words):
    question = generate_text("question", 40)
    essay = generate_text("essay", 300)
    items = [
        (1, question, "forty two"),
        (2, "Why?", essay),
        (3, None, ""),
        (4, "Too short", None),
    ]
    items_df = create_df(spark, ITEMS_SCHEMA, [*items, items[0]])
    benchmark = Benchmark(
        items_df, "item_id", "question", "answer", index_words=index_words
    )
    injected_rows = [
        (
            10,
            f"{generate_text(1, 100)} {question.upper().replace(' ', ', ')}? Forty-two.",
        ),
        (11, f"{LONG_TEXT} {apply_random_edits(question, 2, 0)}"),
        (12, " ".join(sorted(question.split()))),
        (13, " ".join(essay.split()[100:])),
        (14, f"Why? Too short, forty two. {' '.join(question.split()[:8])}"),
    ]
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *injected_rows])

    actual = find_contamination(docs, benchmark).collect()

    assert len(actual) == len(EDGE_CASE_DOCUMENTS) + len(injected_rows)
    overlaps = {
        (row.doc_id, leak.item_id): (leak.question_overlap, leak.answer_overlap)
        for row in actual
        for leak in row.leaks
    }
    high_overlap = pytest.approx(0.9, abs=0.1)
    assert overlaps == {
        (10, 1): (1, 1),
        (11, 1): (high_overlap, 0),
        (13, 2): (0, 2 / 3),
    }
    assert sum(len(row.leaks) for row in actual) == 3
    expected_clean = Counter(
        row for row in docs.collect() if row.doc_id not in (10, 11, 13)
    )
    assert Counter(drop_contaminated(docs, benchmark).collect()) == expected_clean


def test_drop_contaminated_avoids_joins_and_shuffles(spark):
    docs = queries.read_table(spark, support.data_dir(), "documents")
    benchmark = Benchmark(queries.read_table(spark, support.data_dir(), "benchmark"))
    plan = (
        drop_contaminated(docs, benchmark)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "Join" not in plan
    )


def test_detects_item_at_any_offset(spark):
    item = generate_text("item", 64)
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, n)} {item} {generate_text(-n, n % 7)}")
            for n in range(200)
        ],
    )
    benchmark = Benchmark(
        create_df(spark, "item_id bigint, text string", [(None, item)]), min_score=1
    )
    assert drop_contaminated(docs, benchmark).isEmpty()
    assert {
        row.leaks[0].bm25 for row in find_contamination(docs, benchmark).collect()
    } == {1}


def test_partial_overlaps_match_brute_force_comparison(spark):
    items = [
        generate_text(f"q{n}", size).split()
        for n, size in enumerate([12, 37, 64, 65, 96, 150] * 3)
    ]
    texts = []
    for words in items:
        half = math.ceil(len(words) / 2)
        fragments = [
            words[i : i + size] for size in (half - 1, half) for i in range(0, half, 2)
        ]
        fragments.append([*words[:5], "and", "so", "on", *words[5 - half :]][:64])
        for fragment in fragments:
            texts.append(
                [*generate_text(len(texts), len(texts) % 150).split(), *fragment, "end"]
            )

    def get_ngrams(words):
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    expected = set()
    ngrams_by_item = list(map(get_ngrams, items))
    for doc_id, doc_ngrams in enumerate(map(set, map(get_ngrams, texts))):
        for item_id, item_ngrams in enumerate(ngrams_by_item):
            covered = {
                i + offset
                for i, ngram in enumerate(item_ngrams)
                if ngram in doc_ngrams
                for offset in range(5)
            }
            if 2 * len(covered) >= len(items[item_id]):
                expected.add((doc_id, item_id))

    items_df = create_df(
        spark, "item_id bigint, text string", list(enumerate(map(" ".join, items)))
    )
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    actual = find_contamination(docs, Benchmark(items_df)).collect()
    leaks = {(row.doc_id, leak.item_id) for row in actual for leak in row.leaks}
    assert len(leaks) == len(expected) > 0 and leaks == expected


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    items = create_df(spark, ITEMS_SCHEMA, [(1, generate_text(1, 9), None)])
    clean_df = drop_contaminated(
        docs, Benchmark(items.limit(0), question_column="question")
    )
    assert (clean_df.columns, clean_df.count()) == (
        docs.columns,
        len(EDGE_CASE_DOCUMENTS),
    )
    assert find_contamination(
        docs.limit(0), Benchmark(items, question_column="question")
    ).isEmpty()
