"""Tests for the five-stage pipeline from raw documents to training tokens."""

from collections import Counter

import pytest

import corpus_pipeline
from pricewright.llm import frames
from pricewright.llm.queries import read_table
from pricewright.llm.token_store import TokenStore
from pricewright.session import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    data_dir,
    documents,
    reference_word_count,
    table,
)


def test_pipeline_applies_every_stage(spark, monkeypatch, tmp_path):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs, *paths):
            stage_inputs.append(docs.collect())
            return stage(session, docs, *paths)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    stored = (
        corpus_pipeline.run(spark, data_dir(), f"{tmp_path}/store")
        .sort("start")
        .collect()
    )

    raw, non_toxic, deduplicated, decontaminated, mixed = stage_inputs
    assert (
        set(raw) > set(non_toxic) > set(deduplicated) > set(decontaminated) > set(mixed)
    )
    assert mixed[0].__fields__ == read_table(spark, data_dir(), "documents").columns
    labels = {row["doc_id"]: row["toxic"] for row in table("labels")}
    rejected = Counter(labels.get(row.doc_id) for row in set(raw) - set(non_toxic))
    assert rejected[1] > 0.6 * sum(labels.values()) and rejected[0] < 0.02 * len(labels)
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        > 0.9 * len(non_toxic)
    )
    items = [item["text"].lower() for item in table("benchmark")]
    assert set(decontaminated) == {
        row for row in deduplicated if not any(i in row.text.lower() for i in items)
    }
    word_counts = [
        sum(reference_word_count(row.text) for row in rows)
        for rows in (decontaminated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)
    assert [row.doc_id for row in stored] == sorted(row.doc_id for row in mixed)
    assert [row.start for row in stored[1:]] == [
        row.start + row.n_tokens for row in stored[:-1]
    ]
    assert TokenStore.open(f"{tmp_path}/store").documents == len(mixed)


@pytest.mark.parametrize("name", ["toxicity", "near_dedup", "decontamination"])
def test_filter_returns_same_rows_above_broadcast_threshold(
    spark, monkeypatch, configure, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = read_table(spark, data_dir(), "documents")
    expected = Counter(stage(spark, docs, data_dir()).collect())

    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    assert Counter(stage(spark, docs, data_dir()).collect()) == expected
    assert 0 < expected.total() < docs.count()


@pytest.mark.parametrize(
    ("rows", "counts"), [([], [0] * 5), (EDGE_CASE_DOCUMENTS, [9, 6, 9, None, 9])]
)
def test_every_stage_handles_edge_case_rows(spark, rows, counts):
    docs = materialize(documents(spark, rows))
    for (name, stage), expected_count in zip(
        corpus_pipeline.STAGES, counts, strict=True
    ):
        result = materialize(stage(spark, docs, data_dir()))
        assert name == "token_ids" or result.schema == docs.schema
        actual_count = result.count()
        assert (
            len(rows) < actual_count <= 2 * len(rows)
            if expected_count is None
            else actual_count == expected_count
        )
