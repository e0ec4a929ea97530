"""Tests for indexed URL rule matching against a brute-force reference."""

import random
import re

import pytest

from clickledger.llm.recipe import SITE_RULES
from clickledger.llm.url_filters import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    build_rule_table,
)
from tests.llm.support import uses_python_workers, with_clashing_columns
from tests.support import rows


def pages(spark, input_rows: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(input_rows, "page_id long, url string")
    )


def matches_url_pattern(pattern: str, host: str, path: str) -> bool:
    host_regex, slash, path_regex = (
        re.escape(pattern).replace(r"\*", ".*").partition("/")
    )
    labels = host.split(".")
    host_suffixes = (".".join(labels[start:]) for start in range(len(labels)))
    return any(re.fullmatch(host_regex, suffix) for suffix in host_suffixes) and bool(
        re.match(slash + path_regex, path)
    )


def test_site_rules_return_expected_verdicts(spark):
    long_path = "/es/" + "x/" * 100_000
    cases = {
        "https://A.Example.ORG/en/17?q#f": (
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://x.com:80/de/": ("x.com:80", "/de/", None, ALLOW),
        "a#b://É.com/de/\n://org/": ("É.com", "/de/\n://org/", "com/de/", BLOCK),
        "http://net/x.com/de/": ("net", "/x.com/de/", None, ALLOW),
        "http://org\n/": ("org\n", "/", None, ALLOW),
        f"://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    input_rows = [*enumerate(cases), (10, ""), (None, None)]
    classified_df = classify_urls(
        pages(spark, input_rows), build_rule_table(spark, SITE_RULES)
    )
    expected = [(n, *values) for n, values in enumerate(cases.values())] + [
        (None, *cases[None])
    ]
    assert sorted(rows(classified_df), key=str) == sorted(expected, key=str)
    assert not uses_python_workers(classified_df)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_indexed_lookup_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(1)

    def generate_host_and_path(words: list[str]) -> tuple[str, str]:
        host, path = (
            rng.choices(words, k=rng.randint(min_parts, 3)) for min_parts in (1, 0)
        )
        return ".".join(host), "".join(f"/{word}" for word in path)

    words = ["a", "ab", "b", "a-b", "c+", "(é)"]
    urls = [generate_host_and_path(words) for _ in range(400)]
    rules = [
        UrlRule(
            rng.choice([ALLOW, BLOCK]),
            "".join(generate_host_and_path([*words, "*", "a*", "*b"])),
            n % 2,
        )
        for n in range(120)
    ]
    invalid_rules = [UrlRule(BLOCK, None), UrlRule(None, "a"), UrlRule(BLOCK, "")]
    rules_df = build_rule_table(spark, rules + rules[:5] + invalid_rules)
    input_rows = [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)]
    classified_df = classify_urls(
        pages(spark, input_rows), rules_df, "none", broadcast_bytes
    )

    for page_id, rule, verdict in rows(classified_df, "page_id", "rule", "verdict"):
        matching_rules = [
            r for r in rules if matches_url_pattern(r.pattern, *urls[page_id])
        ]
        ranks = [
            (r.priority, len(r.pattern), r.verdict, r.pattern) for r in matching_rules
        ]
        assert (verdict, rule) == max(ranks, default=(0, 0, "none", None))[2:]
    assert classified_df.count() == len(urls)


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(
        pages(spark, []), build_rule_table(spark, SITE_RULES)
    ).isEmpty()
    unmatched_df = classify_urls(
        pages(spark, [(1, "http://a/")]), build_rule_table(spark, [])
    )
    assert rows(unmatched_df) == [(1, "a", "/", None, ALLOW)]
