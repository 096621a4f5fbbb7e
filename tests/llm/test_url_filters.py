"""Test site and wildcard rules, and the index used to look up candidate rules for a URL."""

from pyspark.sql.functions import lit

from siltworks.llm import duckdb_sql, queries
from siltworks.llm.url_filters import (
    index_rules,
    classify_urls,
    build_site_rules,
    build_wildcard_rules,
)
from tests.helpers import assert_matches_sql, assert_rows, create_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    connect_duckdb_table,
    with_conflicting_columns,
)

SITES_SCHEMA = "host string, path string, verdict string"
PATTERNS_SCHEMA = "pattern string, verdict string"


def test_verdicts_match_sql(spark, corpus_dir):
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    assert_matches_sql(
        verdicts_df,
        connect_duckdb_table(corpus_dir, "pages"),
        duckdb_sql.URL_VERDICTS_SQL,
    )


def test_longest_matching_site_rule_takes_precedence(spark, stored, at_scale):
    long_path = "/es/" + "a/" * 50_000
    # All URLs are synthetic.
    cases = {
        "https://WWW.Example.ORG/es/x?q=/en/1": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
            None,
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
            None,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow", None),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow", None),
        "http://example.org": ("example.org", "", None, "allow", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow", None),
        "http://example.net/example.com/de/": (
            "example.net",
            "/example.com/de/",
            None,
            "allow",
            None,
        ),
        "x?to=http://example.com/de/a://b": (
            "example.com",
            "/de/a://b",
            "com/de/",
            "block",
            None,
        ),
        "http://free-bets.example.com/fr/": (
            "free-bets.example.com",
            "/fr/",
            "com/fr/",
            "allow",
            None,
        ),
        "http://free-bets.example.com/en/": (
            "free-bets.example.com",
            "/en/",
            None,
            "block",
            "^bets^",
        ),
        "http://alphabets.example.com/en/": (
            "alphabets.example.com",
            "/en/",
            None,
            "allow",
            None,
        ),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
            None,
        ),
        "example.org/es/": ("", "", None, "allow", None),
        "": ("", "", None, "allow", None),
        None: ("", "", None, "allow", None),
    }
    pages_df = create_df(
        [(page_id, url) for url in cases for page_id in (1, 1, None)],
        "page_id bigint, url string",
    )
    expected = [
        (page_id, *result) for result in cases.values() for page_id in (1, 1, None)
    ]
    assert_rows(queries.url_verdicts(spark, stored(pages=pages_df)), expected)


def test_wildcards_escaping_tie_breaking_and_tokenless_rules(spark):
    patterns = [
        ("/a+b/*.EXE^", "block"),
        ("ads", "block"),
        ("^tie^", "allow"),
        ("^tie^", "block"),
        (None, "block"),
    ]
    rules_df = build_wildcard_rules(
        create_df([*patterns, ("x", None)], PATTERNS_SCHEMA)
    )
    rules_df = rules_df.union(
        build_site_rules(
            create_df([("Ads.Test", None, "allow"), (None, "/", "block")], SITES_SCHEMA)
        )
    )
    cases = {
        "s://x.test/a+b/c/d.exe": ("/a+b/*.EXE^", "block"),
        "s://x.test/aab/c/d.exe": (None, "unsure"),
        "s://x.test/a+b/d.exes": (None, "unsure"),
        "s://x.test/downloads": ("ads", "block"),
        "s://ads.test": ("ads.test", "allow"),
        "s://ads.tests/": ("ads", "block"),
        "s://tie.test/": ("^tie^", "block"),
    }
    pages_df = create_df(
        [(url, "old", "mine") for url in cases], "url string, rule string, token string"
    )
    pages_df = with_conflicting_columns(pages_df)
    classified_df = classify_urls(pages_df, rules_df, default="unsure")
    assert classified_df.columns == [
        "url",
        "rule",
        "token",
        *CONFLICTING_COLUMNS,
        "host",
        "path",
        "rule_kind",
        "verdict",
    ]
    assert_rows(
        classified_df.select("url", "rule", "verdict", "token"),
        [(url, *expected, "mine") for url, expected in cases.items()],
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules_df = build_site_rules(
        create_df(
            [("example.org", "/en/1", "block"), ("example.org", "/en", "block")],
            SITES_SCHEMA,
        )
    )
    tokens_df = create_df(
        [("example",)] * 5 + [("org",)] * 3 + [("en",)] * 2, "token string"
    )
    expected = [("example.org/en/1", "en"), ("example.org/en", "org")]
    assert_rows(index_rules(rules_df, tokens_df).select("rule", "token"), expected)


def test_empty_tables(spark):
    rules_df = build_site_rules(create_df([("org", "/", "block")], SITES_SCHEMA))
    pages_df = create_df([("s://a.org/",)], "url string")
    assert classify_urls(pages_df.filter(lit(False)), rules_df).isEmpty()
    assert_rows(
        classify_urls(pages_df, build_site_rules(create_df([], SITES_SCHEMA))).select(
            "verdict"
        ),
        [("allow",)],
    )
