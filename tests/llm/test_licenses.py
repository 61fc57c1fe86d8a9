"""Tests for license detection, using synthetic documents and license notices."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from pricewright.llm import queries
from pricewright.llm.license_templates import (
    LICENSE_TEXTS,
    LicenseTemplate,
    default_templates,
)
from pricewright.llm.licenses import DEFAULT_THRESHOLD, LicenseMatcher, scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    data_dir,
    documents,
    apply_random_edits,
    plain_words,
    generate_text,
    table,
)


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.9])
def test_pruning_preserves_best_match(threshold):
    rng = random.Random(threshold)
    template_words = [rng.choices("abcdef", k=rng.randint(2, 14)) for _ in range(12)]
    texts = [rng.choices("abcdefg", k=rng.randint(0, 25)) for _ in range(150)]
    templates = [
        LicenseTemplate(str(n), " ".join(words))
        for n, words in enumerate(template_words)
    ]

    actual = LicenseMatcher(templates, threshold).scan(pa.array(map(" ".join, texts)))

    for words, matches in zip(texts, actual):
        spans = ((start, end) for end in range(len(words) + 1) for start in range(end))
        passage_bigrams = [set(pairwise(words[start:end])) for start, end in spans]
        template_bigrams = [set(pairwise(tokens)) for tokens in template_words]
        best_dice = max(
            (
                2 * len(a & b) / (len(a) + len(b))
                for a in passage_bigrams
                for b in template_bigrams
            ),
            default=0,
        )
        actual_dice = max((match.dice for match in matches), default=0)
        assert actual_dice == pytest.approx(best_dice if best_dice >= threshold else 0)


@pytest.mark.parametrize(
    "words, repeats", [(11, 1), (45, 1), (49, 1), (50, 1), (60, 1), (3, 400)]
)
def test_insertion_prevents_match_only_below_dice_threshold(words, repeats):
    # Insert synthetic words into the license text.
    license_words = plain_words(LICENSE_TEXTS["MIT"])
    text = [
        *license_words[:80],
        *[f"x{n}" for n in range(words)] * repeats,
        *license_words[80:],
    ]
    license_bigrams = set(pairwise(license_words))
    text_bigrams = set(pairwise(text))
    dice = (
        2
        * len(license_bigrams & text_bigrams)
        / (len(license_bigrams) + len(text_bigrams))
    )

    [matches] = LicenseMatcher(default_templates(), DEFAULT_THRESHOLD).scan(
        pa.array([" ".join(text)])
    )

    expected = [("MIT", pytest.approx(dice), 0)] if dice >= DEFAULT_THRESHOLD else []
    assert [match[:3] for match in matches] == expected


def test_each_template_matches_its_own_license():
    templates = default_templates()
    texts = pa.array(
        f"{generate_text(1, 30)}\n{template.text}\n{generate_text(2, 30)}"
        for template in templates
    )
    actual = LicenseMatcher(templates, DEFAULT_THRESHOLD).scan(texts)
    assert [[match[:3] for match in matches] for matches in actual] == [
        [(t[0], 1, 30)] for t in templates
    ]


def test_common_notices_resolve_to_full_license_id():
    cc_prefix = "This work is licensed under a Creative Commons Attribution"
    notices = {
        f"{cc_prefix}-NonCommercial-NoDerivs 3.0 Unported License.": [
            "CC-BY-NC-ND-3.0"
        ],
        f"{cc_prefix}-ShareAlike 2.0 Generic License.": ["CC-BY-SA-2.0"],
        "Licensed under the terms of the MIT license.": ["MIT"],
        "Made available under the terms of the Eclipse Public License 2.0.": [
            "EPL-2.0"
        ],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "license: cc-by-sa-4.0": ["CC-BY-SA-4.0"],
        "Licensed under the terms of the agreement. The license, the terms of the lease.": [],
    }
    actual = LicenseMatcher(default_templates(), DEFAULT_THRESHOLD).scan(
        pa.array(list(notices))
    )
    assert [[match.license for match in matches] for matches in actual] == list(
        notices.values()
    )


def test_handles_edited_text_multiple_notices_and_edge_cases(spark):
    commented_license = (
        apply_random_edits(LICENSE_TEXTS["MIT"], 4, 0).upper().replace(", ", ",\n// ")
    )
    injected_rows = [
        (
            10,
            f"Copyright 2020 Somebody. All rights reserved.\n{commented_license}\n{generate_text(1, 50)}",
        ),
        (11, f"{LONG_TEXT} (licenced under the Apache Licence, version 2.0)"),
        (12, "Licensed under the Frobnicator License. All wrongs reserved."),
    ]
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *injected_rows])

    *unlicensed, multi_license, trailing_notice, unknown_license = scan_licenses(
        docs
    ).collect()

    assert all(row[1:] == (None, None, []) for row in (*unlicensed, unknown_license))
    assert [match.license for match in multi_license.matches] == [
        "MIT",
        "All-Rights-Reserved",
    ]
    assert multi_license.license == "MIT" and 0.9 < multi_license.dice < 1
    assert trailing_notice.matches == [("Apache-2.0", 1, len(LONG_TEXT.split()), 8)]
    assert scan_licenses(docs.limit(0)).isEmpty()
    assert scan_licenses(docs, templates=[]).filter("license IS NOT NULL").isEmpty()


def test_query_detects_document_licenses(spark):
    notices = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "All-Rights-Reserved",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    actual = queries.document_licenses(spark, data_dir()).collect()
    assert {row.doc_id: row.license for row in actual} == {
        row["doc_id"]: next(
            (name for notice, name in notices.items() if notice in row["text"]), None
        )
        for row in table("documents")
    }
