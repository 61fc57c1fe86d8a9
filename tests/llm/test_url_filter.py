"""Tests for URL rules, host segmentation and the URL classifier. All URLs are synthetic."""

import math
from collections import Counter
from itertools import product

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm import queries, queries_sql
from pricewright.llm.url_filter import (
    fit_url_model,
    classify_urls,
    segment,
    collect_word_costs,
)
from tests.llm.support import data_dir, documents
from tests.support.snapshot import (
    assert_same_rows,
    create_df,
    select_columns,
    collect_rows,
)

PAGES = "page_id bigint, url string"
EXAMPLES = "url string, blocked boolean"
WORDS = "best casino daily essex free news poker sex test".split()
COSTS = dict.fromkeys(WORDS, 5.0)


@settings(deadline=None, database=None)
@given(
    st.text("ab", max_size=8),
    st.dictionaries(st.text("ab", max_size=3), st.floats(0, 20)),
)
def test_viterbi_finds_minimum_cost_segmentation(name, costs):
    def total_cost(words):
        return sum(costs.get(word, (4 + len(word)) * math.log(10)) for word in words)

    split_patterns = product(("", " "), repeat=len(name))
    min_cost = min(
        total_cost("".join(map("".join, zip(name, separators))).split())
        for separators in split_patterns
    )
    words = segment(name, costs)
    assert "".join(words) == name and total_cost(words) == pytest.approx(min_cost)


def test_learned_vocabulary_segments_hosts_without_splitting_known_words(spark):
    texts = create_df(
        spark,
        "text string",
        [("The best Essex news, free, daily.",), (None,), ("sex",)],
    )
    costs = collect_word_costs(texts)
    assert segment("bestfreecasino", costs) == ["best", "free", "casino"]
    assert segment("essexdailynews", costs) == ["essex", "daily", "news"]


def test_rarest_word_cost_reflects_relative_frequency_in_large_vocabulary(spark):
    common = " ".join(map("".join, product("abcdefghijkl", repeat=5)))
    costs = collect_word_costs(
        create_df(spark, "text string", [(common,), (common,), ("zebra",)])
    )
    assert costs["zebra"] == pytest.approx(math.log(2 * 12**5 + 1))


def test_url_verdicts_segments_hosts_using_page_text_vocabulary(spark, tmp_path):
    html = "<title>Ro</title><script>crossroads</script><p id=crossroads>Cross roads, caf&eacute;"
    rows = [(1, "http://crossroadscafé.org", html), (2, "http://casino.org", None)]
    create_df(spark, f"{PAGES}, html string", rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = queries.url_verdicts(spark, str(tmp_path)).sort("page_id").collect()
    assert [(row.host_words, row.verdict) for row in actual] == [
        (["cross", "roads", "café", "org"], "allow"),
        (["casino", "org"], "block"),
    ]


def test_block_probability_matches_multinomial_naive_bayes(spark):
    examples = {
        ("http://freecasino.test/win", True): "free casino test /win",
        ("http://best-poker.test/win/win", True): "best poker test /win /win",
        ("http://dailynews.test/a", False): "daily news test /a",
        ("http://bestnews.test", False): "best news test",
        ("http://essexnews.test/win", False): "essex news test /win",
        ("http://casino.test", None): "",
    }
    counts = {label: Counter() for label in (True, False, None)}
    for (_, label), tokens in examples.items():
        counts[label].update(tokens.split())
    odds = 2 / 3
    smoothing = 0.1 / (counts[True].total() + counts[False].total())
    for token in "best casino poker test /win /unseen".split():
        odds *= counts[True][token] / counts[True].total() + smoothing
        odds /= counts[False][token] / counts[False].total() + smoothing

    model = fit_url_model(create_df(spark, EXAMPLES, examples), COSTS)
    urls = [
        (1, "https://BestCasinoPoker.test/win/unseen"),
        (2, "http://dailyessexnews.test"),
    ]
    gambling, news = classify_urls(create_df(spark, PAGES, urls), model).collect()

    assert gambling.block_probability == pytest.approx(odds / (1 + odds), rel=1e-5)
    assert (gambling.verdict, news.verdict) == ("block", "allow")


def test_rules_handle_edge_case_urls(spark):
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://org/fr/://y\n": ("org", "/fr/://y\n", "org/fr/", "allow"),
        "://É.net:80/": ("É.net:80", "/", None, "allow"),
        f"a://{'b' * 20_000}.net/": (f"{'b' * 20_000}.net", "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = documents(spark, [(None, url) for url in cases] * 2, PAGES)
    allow_all_model = fit_url_model(create_df(spark, EXAMPLES, []), COSTS)

    actual = classify_urls(pages, allow_all_model, queries.URL_RULES)

    assert [row[1:5] for row in actual.collect()] == list(cases.values()) * 2
    assert classify_urls(pages.limit(0), allow_all_model).isEmpty()


def test_url_verdicts_applies_rules_and_falls_back_to_classifier(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir()}/pages.parquet").create_view("pages")
    rule_matches = connection.sql(queries_sql.RULED_URLS).to_arrow_table().to_pylist()

    actual = collect_rows(queries.url_verdicts(spark, data_dir()))

    assert_same_rows(
        select_columns((row for row in actual if row["rule"]), *rule_matches[0]),
        rule_matches,
    )
    # In the sample data, only hosts in blocked categories contain a hyphen.
    model_verdicts = {
        ("-" in row["host"], row["verdict"]) for row in actual if not row["rule"]
    }
    assert model_verdicts == {(True, "block"), (False, "allow")}
