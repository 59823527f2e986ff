"""Judging URLs, against a search through all rules. The URLs are made up for the tests."""

import random
import re

import pytest
from pyspark.sql.functions import col, count, count_if

from roadpace.llm import queries, queries_sql, url_filter
from roadpace.llm.bloom import BlockedBloomFilter
from roadpace.llm.url_filter import RULES, build_exact_match_rules, apply_url_rules
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_matches_sql,
    lowercase_ascii,
    table,
    with_clashing_columns,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "http://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/a#b?c",
    "http://example.org/ES/",
    "http://example.org:80/es/",
    "http://badexample.org/es/",
    "http://example.org/en/12",
    "http://org/",
    "http://İ.com/de/\n?u=http://example.org/es/",
    "http://" + "a." * 50_000 + "com/de/" + "x" * 100_000,
]


def pages(spark, rows):
    return with_clashing_columns(table(spark, "page_id long, url string", rows))


def reference_verdict(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (lowercase_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    )
    matching_rules = [
        (len(domain + prefix), len(domain), exact, verdict, domain + prefix)
        for domain, prefix, verdict, exact in rules
        if (host, path) == (domain, prefix)
        or (not exact and f".{host}".endswith(f".{domain}") and path.startswith(prefix))
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("long_list", [False, True])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, long_list):
    rng = random.Random(0)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randrange(max_parts)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"]), rng.random() < 0.3)
        for _ in range(400)
    ]
    rules = [rule for rule in rules if not rule[0].endswith("ab")] + queries.URL_RULES
    rows = list(
        enumerate(
            EDGE_CASE_URLS
            + ["https://" + "".join(generate_host_and_path(4)) for _ in range(500)]
        )
    )
    rows += [rows[6], (None, EDGE_CASE_URLS[6]), (6, EDGE_CASE_URLS[10])]
    if long_list:
        monkeypatch.setattr(url_filter, "pinned_if_small", lambda df: None)
    max_filter_bytes = 64 if long_list else 1 << 20
    verdicts_df = apply_url_rules(
        pages(spark, rows),
        table(spark, RULES, rules),
        max_filter_bytes=max_filter_bytes,
    )
    assert_same_rows(
        verdicts_df,
        [(page_id, *reference_verdict(url, rules)) for page_id, url in rows],
    )


def test_blocklist_blocks_only_exact_matches_after_normalization(spark):
    rules_df = build_exact_match_rules(
        table(spark, "url string", [("http://Bad.test/a?x",), (None,)])
    )
    urls = [
        "https://BAD.test/a#top",
        "http://bad.test/ab",
        "http://www.bad.test/a",
        None,
    ]
    blocked_df = apply_url_rules(pages(spark, enumerate(urls)), rules_df).filter(
        "verdict = 'block'"
    )
    assert_same_rows(blocked_df, [(0, "bad.test", "/a", "bad.test/a", "block")])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000))
    candidates_df = bloom.possible_members(spark.range(220_000))
    true_positives, false_positives = candidates_df.agg(
        count_if(col("id") < 20_000), count("*") - 20_000
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 0.003 * 200_000


def test_handles_empty_input_and_incomplete_rules(spark):
    incomplete_rules = [(None, "/", "block", False), ("a.test", "/", None, False)]
    for rules in ([], incomplete_rules):
        verdicts_df = apply_url_rules(
            pages(spark, [(1, "http://a.test/")]), table(spark, RULES, rules)
        )
        assert_same_rows(verdicts_df, [(1, "a.test", "/", None, "allow")])
    assert apply_url_rules(
        pages(spark, []), table(spark, RULES, queries.URL_RULES)
    ).isEmpty()


def test_sample_page_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), queries_sql.URL_VERDICTS, sample_dir
    )
