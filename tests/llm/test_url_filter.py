"""Tests for URL classification against hand-computed results. All URLs are synthetic."""

import pytest

from fairsky.llm.queries import URL_RULES
from fairsky.llm.url_filter import UrlRule, Term, Vocabulary, classify_urls
from tests.building import table
from tests.llm.corpus import with_colliding_columns

RULE_MATCH_CASES = {
    "https://Example.COM/en/a?x=/y#z": (
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "https://a.www.example.com/en/porn": (
        "a.www.example.com",
        "/en/porn",
        "www.example.com/en/",
        "allow",
    ),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://example.com?/en/": ("example.com", "", None, "allow"),
    "://net/fr/x://org/": ("net", "/fr/x://org/", "net/fr/", "block"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "http://ÄB.example.net/es": ("Äb.example.net", "/es", None, "allow"),
    "http://a\n.net/es/\nb": ("a\n.net", "/es/\nb", "net/es/", "block"),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}

TERM_MATCH_CASES = {
    "http://example.org/freepornhere": "block",
    "http://example.org/%70orn": "block",
    "http://example.org/xxx2": "block",
    "http://example.org/superbowl-xxxviii": "allow",
    "http://essex.example.org/sussex-nutcracker-specialist": "allow",
    "http://example.org/casino/casino/casino": "allow",
    "http://example.org/casino?game=POKER": "block",
    "http://example.org/bestCasinoPoker": "block",
    "http://example.org/free-adult-courses": "allow",
    "http://example.org/free-cheap-pills": "block",
    "http://example.org/" + "a/" * 500_000 + "xxx": "block",
    "xxx": "block",
}


def make_pages_df(spark, pages):
    return table(
        spark,
        "page_id long, url string",
        [{"page_id": page_id, "url": url} for page_id, url in pages],
    )


def test_longest_matching_rule_takes_precedence(spark):
    classified_df = classify_urls(
        with_colliding_columns(make_pages_df(spark, enumerate(RULE_MATCH_CASES))),
        URL_RULES,
    ).orderBy("page_id")
    assert [row[1:5] for row in classified_df.collect()] == list(
        RULE_MATCH_CASES.values()
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    results = (
        classify_urls(make_pages_df(spark, enumerate(TERM_MATCH_CASES)))
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in results] == list(TERM_MATCH_CASES.values())
    assert (results[9].strict_terms, results[9].soft_terms, results[9].soft_weight) == (
        [],
        ["cheap", "free", "pills"],
        2,
    )


@pytest.mark.parametrize(
    ("terms", "verdict"), [([], "allow"), ([Term("Ab", strict=True)], "block")]
)
def test_custom_vocabulary_handles_duplicate_rows_and_null_ids(spark, terms, verdict):
    results = classify_urls(
        make_pages_df(spark, [(None, "x/aB")] * 2), vocabulary=Vocabulary(terms)
    ).collect()
    assert [(row.page_id, row.verdict) for row in results] == [(None, verdict)] * 2


def test_handles_empty_table_and_rejects_invalid_rule(spark):
    assert classify_urls(make_pages_df(spark, []), URL_RULES).isEmpty()
    with pytest.raises(ValueError):
        UrlRule("maybe", "com")
