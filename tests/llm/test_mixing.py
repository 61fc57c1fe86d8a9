"""Tests for mixing sources to target weights."""

import re
from collections import Counter

import pytest

from pricewright.llm import queries
from pricewright.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    data_dir,
    documents,
    reference_word_count,
    table,
)
from tests.support.snapshot import assert_same_rows, collect_rows


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Compute targets by capping one source at a time and redistributing the remaining budget."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped[over_cap[0]] = max_epochs * sizes[over_cap[0]]


def sum_by_source(rows, column):
    sums = Counter()
    for row in rows:
        sums[row["source"]] += row[column]
    return sums


def test_query_matches_reference_water_filling_targets(spark):
    plan_df = queries.source_mix(spark, data_dir())
    plan = collect_rows(plan_df)
    sizes = {
        row["doc_id"]: reference_word_count(row["text"]) for row in table("documents")
    }
    source_sizes = sum_by_source(plan, "size")
    weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = reference_targets(source_sizes, weights, 1.5, 2)

    assert {row["doc_id"]: row["size"] for row in plan} == sizes
    assert {row["source"]: row["source_size"] for row in plan} == source_sizes
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    assert sum_by_source(plan, "taken") == pytest.approx(targets, rel=0.03)
    assert all(
        abs(row["copies"] - row["target"] / row["source_size"]) < 1 for row in plan
    )
    assert not re.search(
        "Python|Arrow|Pandas", plan_df._jdf.queryExecution().toString()
    )


def test_caps_cascade_and_sampling_depends_only_on_seed(spark):
    counts = {"tiny": 10, "small": 40, "hot": 950}
    rows = [
        (f"{source} {n}", source)
        for source, count in counts.items()
        for n in range(count)
    ]
    docs = documents(spark, [(n, *row) for n, row in enumerate(rows)])
    weights = {"tiny": 10, "small": 1, "hot": 5}
    config = MixConfig(budget=1, max_epochs=2)

    plan = collect_rows(plan_mix(docs, weights, config))

    assert sum_by_source(plan, "taken") == {"tiny": 40, "small": 160, "hot": 1800}
    assert_same_rows(collect_rows(plan_mix(docs.repartition(5), weights, config)), plan)
    reseeded = collect_rows(
        plan_mix(docs, weights, MixConfig(budget=1, max_epochs=2, seed=1))
    )
    excluded_ids = [
        {row["doc_id"] for row in plan_rows if not row["copies"]}
        for plan_rows in (plan, reseeded)
    ]
    assert len(excluded_ids[0] & excluded_ids[1]) < 15


def test_handles_budget_above_all_caps_and_unweighted_source(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", None), (3, "d", "unweighted")])
    plan = plan_mix(docs, {"x": 1, None: 5}, MixConfig(budget=9, max_epochs=3))
    assert {row.doc_id: row.copies for row in plan.collect()} == {1: 3, 2: 3, 3: 0}


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark, small_pieces):
    names = ["", "B", "a", *(f"s{n:02}" for n in range(20)), "é", "\uffff", "😀", None]
    docs = documents(spark, [(0, "", name) for name in names[::-1] * 2])
    expected = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    assert dict(cyclic_weights(docs, (3, 1, 2)).collect()) == expected


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS])
def test_replicates_edge_case_rows_as_planned(spark, rows):
    docs = documents(spark, rows)
    weights = cyclic_weights(docs, (3, 1, 2))
    plan = plan_mix(docs, weights, queries.MIX_CONFIG)
    mixed = mix_sources(docs, weights, queries.MIX_CONFIG)
    plan_rows = plan.collect()
    assert sorted(row.size for row in plan_rows) == sorted(
        reference_word_count(row[1]) for row in rows
    )
    assert mixed.columns == docs.columns
    expected_counts = Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert (
        Counter(row.doc_id for row in mixed.select("doc_id").collect())
        == expected_counts
    )
