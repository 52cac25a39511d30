"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest

from penumbra.llm import plans, plans_sql
from penumbra.llm.url_filter import RULE_SCHEMA, apply_url_rules
from penumbra.runtime.frames import create_small_dataframe
from tests.comparing import assert_matches_sql
from tests.llm.corpus import sort_rows, with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/Page#/es/",
    "http://É.example.com/EN/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://a.net/es",
    "a?b://net/es/\n?u=http://example.com/en/",
    "http://" + "a." * 5000 + "net/fr/" + "b/" * 5000,
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string")
    )


def test_sample_pages_match_sql(spark, medium_dir):
    assert_matches_sql(
        plans.filter_urls(spark, medium_dir), plans_sql.URL_VERDICTS, medium_dir
    )


def test_edge_case_and_duplicate_pages_match_sql(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_URLS), *[(None, "http://x.net/es/1")] * 200]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        plans.filter_urls(spark, str(tmp_path)), plans_sql.URL_VERDICTS, tmp_path
    )


@pytest.mark.parametrize("options", [{}, {"prefix_bytes": 1, "max_broadcast_bytes": 0}])
def test_large_rule_set_matches_brute_force_despite_prefix_collisions(spark, options):
    rng = random.Random(5)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))

    def generate_path():
        return ("/" + "".join(rng.choices("ab/", k=5)))[: rng.randint(0, 6)]

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(150)
    ]
    urls = [f"https://{generate_host()}{generate_path()}" for _ in range(500)]
    expected = []
    for page_id, url in enumerate(urls):
        url_host, url_path = re.fullmatch("https://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{url_host}".endswith(f".{rule_host}")
            and url_path.startswith(rule_path)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        expected.append((page_id, url_host, url_path, rule, verdict))

    malformed_rules = [
        ("block", None, "/"),
        ("block", "b.b.b.a", "b/"),
        ("block", "a/aa", ""),
    ]
    rules_df = create_small_dataframe(spark, rules + malformed_rules, RULE_SCHEMA)
    verdicts_df = apply_url_rules(
        pages(spark, enumerate(urls)), rules_df, "block", **options
    )
    assert sort_rows(verdicts_df.collect()) == sort_rows(expected)


def test_handles_empty_page_and_rule_tables(spark):
    rules_df, empty_rules_df = (
        create_small_dataframe(spark, rows, RULE_SCHEMA)
        for rows in (plans.URL_RULES, [])
    )
    assert apply_url_rules(pages(spark, []), rules_df).collect() == []
    verdicts_df = apply_url_rules(
        pages(spark, [(1, "http://a.net/es/")]), empty_rules_df
    )
    assert sort_rows(verdicts_df.collect()) == [(1, "a.net", "/es/", None, "allow")]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="must be allow or block"):
        apply_url_rules(
            pages(spark, []),
            create_small_dataframe(spark, [("deny", "a", "/")], RULE_SCHEMA),
        )
