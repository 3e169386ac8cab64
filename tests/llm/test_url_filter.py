"""Tests for URL filtering. All URLs used here are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from stagetrace.llm import url_filter
from stagetrace.llm.queries import URL_RULES, url_verdicts
from stagetrace.llm.url_filter import apply_url_rules
from stagetrace.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    assert_matches_statement,
    assert_native_plan,
    with_extra_columns,
)

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"

EXPECTED_VERDICTS = {
    "http://a.Example.NET/en/1?x=/de/": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "://net/#/en/": ("net", "/", "net/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://example.com/de/x://y.org/fr/": (
        "example.com",
        "/de/x://y.org/fr/",
        "example.com/de/",
        "block",
    ),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "http://example.com.evil.org/fr/\n": (
        "example.com.evil.org",
        "/fr/\n",
        "org/fr/",
        "allow",
    ),
    "http://É.planet/": ("É.planet", "/", None, "allow"),
    "http://x.net/" + "y" * 100_000: ("x.net", "/" + "y" * 100_000, "net/", "block"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def reference_verdict(url: str, rules: list[tuple], default: str) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_apply_url_rules_handles_edge_cases(spark):
    pages_df = create_literal_df(
        spark, [(None, url) for url in EXPECTED_VERDICTS] * 2, PAGES
    )
    pages_df = with_extra_columns(pages_df, "host", "key", "step", "rule")
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("planet", "/", None),
        ("planet", "/", "maybe"),
    ]
    verdicts_df = apply_url_rules(
        pages_df,
        with_extra_columns(
            create_literal_df(spark, [*URL_RULES, *URL_RULES, *invalid_rules], RULES),
            "url",
        ),
    )
    assert_native_plan(verdicts_df)
    assert_same_rows(
        verdicts_df, [(None, url, *result) for url, result in EXPECTED_VERDICTS.items()]
    )


def test_apply_url_rules_matches_brute_force(spark):
    rng = Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "a", "b", "ab", "a-", "é", "𝒳"], k=rng.randint(1, 4))
        )
        return host, "/".join(
            ["", *rng.choices(["", "a", "aa", "\0", "é"], k=rng.randrange(4))]
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(250)
    ]
    urls = ["x://{}{}".format(*generate_host_and_path()) for _ in range(1000)] + [
        "x://a.a/a/a"
    ] * 500
    verdicts_df = apply_url_rules(
        create_literal_df(spark, enumerate(urls), PAGES),
        create_literal_df(spark, rules, RULES),
        "block",
    )
    assert_same_rows(
        verdicts_df,
        [
            (i, url, *reference_verdict(url, rules, "block"))
            for i, url in enumerate(urls)
        ],
    )


def test_skewed_host_is_split_across_range_partitions(spark):
    urls_df = spark.range(20_000).selectExpr(
        "id AS page_id", "'x://a.b/' AS url", "'b.a.' AS key"
    )
    events_df = url_filter._merge_urls_and_prefixes(
        urls_df, create_literal_df(spark, [("b.",)], "key string")
    )
    assert events_df.groupBy("range_no").count().agg(F.max("count")).first()[0] < 2000


def test_handles_empty_inputs_null_rule_path_and_invalid_default(spark):
    pages_df = create_literal_df(spark, [(1, "x://a.b")], PAGES)
    rules_df = create_literal_df(spark, [("B", None, "block")], RULES)
    assert_same_rows(
        apply_url_rules(pages_df, rules_df), [(1, "x://a.b", "a.b", "", "b", "block")]
    )
    assert_same_rows(
        apply_url_rules(pages_df, rules_df.limit(0)),
        [(1, "x://a.b", "a.b", "", None, "allow")],
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    with pytest.raises(ValueError, match="default verdict"):
        apply_url_rules(pages_df, rules_df, "maybe")


def test_url_verdicts_match_reference_sql_on_corpus(spark, corpus_dir):
    assert_matches_statement(
        url_verdicts(spark, corpus_dir), "url_verdicts", corpus_dir
    )
