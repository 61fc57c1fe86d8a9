"""Tests for exact deduplication."""

import hashlib
from collections import defaultdict

import duckdb
import pytest

from pricewright.llm import queries, queries_sql
from pricewright.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import EDGE_CASE_DOCUMENTS, data_dir, documents
from tests.support.snapshot import assert_same_rows, collect_rows


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        group_fields = {
            "group_size": len(ids),
            "text_sha256": hashlib.sha256(content).hexdigest(),
        }
        for rank, doc_id in enumerate(ids):
            yield {
                "doc_id": doc_id,
                "keep_id": ids[0],
                "kept": rank == 0,
            } | group_fields


def test_query_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir()}/documents.parquet").create_view("documents")
    expected = (
        connection.sql(queries_sql.EXACT_DUPLICATE_GROUPS).to_arrow_table().to_pylist()
    )
    assert_same_rows(
        collect_rows(queries.exact_duplicate_groups(spark, data_dir())), expected
    )


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_DOCUMENTS, (7, "aÉ"), (8, "AÉ"), (9, "Aé")]]
)
def test_handles_edge_cases_and_ignores_only_ascii_case(spark, rows):
    assert_same_rows(
        collect_rows(find_exact_duplicates(documents(spark, rows))),
        list(reference_duplicate_groups(rows)),
    )


def test_handles_bucket_overflow_and_hash_collisions(spark, small_pieces):
    rows = [(n, "hot" if n % 3 == 0 else f"Text {n % 50}") for n in range(300)]
    actual = find_exact_duplicates(
        documents(spark, rows).repartition(3),
        table_bytes=400,
        hasher=lambda content: content[-1],
    )
    assert_same_rows(collect_rows(actual), list(reference_duplicate_groups(rows)))
