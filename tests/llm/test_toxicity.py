"""Tests for the per-class Kneser-Ney models and toxicity scoring. All insults are synthetic."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import queries
from pricewright.llm.kneser_ney import (
    DISCOUNT,
    ClassModels,
    fit_class_models,
    extract_bigrams,
)
from pricewright.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    data_dir,
    documents,
    generate_text,
    table,
)
from tests.support.snapshot import create_df

EXAMPLES = "text string, marked boolean"
LABELS = "doc_id bigint, toxic int"


def make_text_with_phrase(seed: int, phrase: str) -> str:
    return " ".join(f"{generate_text((seed, part), 25)} {phrase}" for part in range(3))


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels where toxicity depends on word order, not word frequency."""
    texts = [
        (n, make_text_with_phrase(n, "wet sock" if n % 4 == 0 else "sock wet"))
        for n in range(100, 500)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in texts] + [
        (None, 1),
        (4, None),
        (1, 0),
        (100, 0),
    ]
    return documents(spark, [*texts, *EDGE_CASE_DOCUMENTS]), create_df(
        spark, LABELS, labels
    )


def test_identical_classes_reduce_to_interpolated_kneser_ney(spark):
    texts = ["a b a b c", "b c a b", "c c a b d"]
    models = fit_class_models(create_df(spark, EXAMPLES, product(texts, (True, False))))

    bigrams = Counter(
        bigram for t in texts * 2 for bigram in set(pairwise(["<s>", *t.split()]))
    )
    counts = Counter(word for _, word in bigrams.elements()) + Counter(
        {"<s>": 2 * len(texts)}
    )
    continuations = Counter(word for _, word in bigrams)
    test_words = "a b d a unseen c".split()
    expected = []
    for history, word in zip(["<s>", *test_words], test_words):
        lower_order_prob = (continuations[word] or DISCOUNT) / (len(bigrams) + DISCOUNT)
        discounted = {
            w: (n - DISCOUNT) / counts[h]
            for (h, w), n in bigrams.items()
            if h == history
        }
        expected.append(
            discounted.get(word, 0) + (1 - sum(discounted.values())) * lower_order_prob
        )
    actual = models.probabilities(
        *extract_bigrams(pa.array([" ".join(test_words)]))[:2]
    )
    np.testing.assert_allclose(actual, [expected, expected], rtol=1e-5)


def test_conditional_probabilities_sum_to_one(spark):
    rows = [
        (make_text_with_phrase(n, "wet sock" if n % 2 else "dry sock"), n % 2 == 1)
        for n in range(60)
    ]
    models = fit_class_models(create_df(spark, EXAMPLES, rows))
    vocabulary = np.append(models.words, 0)
    for history in extract_bigrams(pa.array(["w1 wet sock unseen end"]))[0]:
        sums = models.probabilities(np.full_like(vocabulary, history), vocabulary).sum(
            axis=1
        )
        np.testing.assert_allclose(sums, 1, rtol=1e-4)


def test_held_out_recall_and_false_positive_rate(spark):
    labels = {row["doc_id"]: row["toxic"] for row in table("labels", "sf0.1")}
    scores = queries.toxicity_scores(spark, data_dir("sf0.1")).collect()

    assert len(scores) == len(table("documents", "sf0.1"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.01 * (confusion[0, 1] + confusion[0, 0])


def test_word_order_affects_score_and_edge_case_rows_are_not_flagged(spark, labelled):
    model = fit_toxicity(*labelled)
    toxic_suffix_text = " ".join(LONG_TEXT.split()[:20_000]) + " wet sock w1" * 1500
    unseen = [
        (7, make_text_with_phrase(7, "Wet, SOCK!")),
        (8, make_text_with_phrase(8, "sock wet")),
        (9, toxic_suffix_text),
    ]
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *unseen])

    scores = score_toxicity(docs, model).collect()

    assert [row.doc_id for row in scores if row.predicted] == [7, 9]
    assert [row.score for row in scores[:3]] == [0, 0, 0]
    filtered_docs = drop_toxic(docs, model)
    assert (filtered_docs.columns, filtered_docs.count()) == (
        docs.columns,
        len(EDGE_CASE_DOCUMENTS) + 1,
    )
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_rare_and_unseen_words_back_off_to_their_stem(spark):
    def make_text(seed: int, stem: str) -> str:
        return " ".join(
            f"{generate_text((seed, part), 25)} {stem}{part}x{seed}"
            for part in range(3)
        )

    rows = [
        (make_text(n, "soggy" if n % 4 == 0 else "sunny"), n % 4 == 0)
        for n in range(200)
    ]
    models = fit_class_models(create_df(spark, EXAMPLES, rows))

    word_forms = ["soggy0x4", "Soggyness", "sunny0x5", "sunnyness", "sog", "unheard"]
    clean_loglik, toxic_loglik, _ = models.log_likelihoods(pa.array(word_forms))
    assert (toxic_loglik - clean_loglik > 1).tolist() == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    np.testing.assert_allclose(models.word_probabilities.sum(axis=1), 1, rtol=1e-4)


def test_single_toxic_word_does_not_flag_words_sharing_its_prefix(spark):
    rows = [
        (make_text_with_phrase(n, "soggy" if n % 4 == 0 else "sunny"), n % 4 == 0)
        for n in range(200)
    ]
    models = fit_class_models(create_df(spark, EXAMPLES, rows))
    clean_loglik, toxic_loglik, _ = models.log_likelihoods(
        pa.array(["soggy", "soggybottom"])
    )
    assert (toxic_loglik - clean_loglik > 1).tolist() == [True, False]


def test_sample_byte_limit_bounds_vocabulary_size(labelled):
    model = fit_toxicity(*labelled, max_bytes_per_class=2_000)
    assert 0 < len(ClassModels(*model.tables.value).words) <= 2 * 2_000 / len("w1 ")


def test_downsampling_negative_class_does_not_inflate_false_positives(spark):
    # 10% of texts are labelled toxic, but only a third of those contain the toxic phrase. Texts
    # without it are therefore 7% toxic in the full dataset and 40% toxic in a balanced sample.
    texts = [
        (n, make_text_with_phrase(n, "wet sock" if n % 30 == 0 else ""))
        for n in range(4000)
    ]
    docs = create_df(spark, "doc_id bigint, text string", texts)
    labels = create_df(spark, LABELS, [(n, int(n % 10 == 0)) for n in range(3000)])
    held_out_negatives = docs.filter("doc_id >= 3000 AND doc_id % 10 > 0")

    def count_false_positives(**sample_limits: int) -> int:
        model = fit_toxicity(docs, labels, **sample_limits)
        return score_toxicity(held_out_negatives, model).filter("predicted = 1").count()

    assert (
        count_false_positives(max_rows_per_class=300)
        <= count_false_positives() + 0.02 * held_out_negatives.count()
    )


def test_no_documents_are_dropped_without_toxic_examples(labelled):
    docs, labels = labelled
    for label_subset in (labels.limit(0), labels.filter("toxic = 0")):
        assert (
            drop_toxic(docs, fit_toxicity(docs, label_subset)).count() == docs.count()
        )
