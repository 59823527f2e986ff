"""Allow or block pages using a URL rule table that may be too large to broadcast.

A URL's *canonical* form is its ASCII-lowercased host and its path. Each page is expanded into the
few canonical URLs that a matching rule could have. A Bloom filter over the rules discards nearly
all of these lookup keys map-side, and an exact join removes the false positives.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    right,
    struct,
    transform,
    translate,
)

from roadpace.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter
from roadpace.operators.lookup import pinned_if_small

ALLOW, BLOCK = "allow", "block"
RULES = "host string, path string, verdict string, exact boolean"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_KEY = ["rule_host", "rule_path", "exact"]


def canonicalise_url(url: Column | str) -> list[Column]:
    """Return ``host`` and ``path`` columns. Both are empty if the URL is null or has no ``://``."""
    url = coalesce(url, lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def build_exact_match_rules(urls: DataFrame, verdict: str = BLOCK) -> DataFrame:
    """Build an exact-match rule for each ``url``, ignoring its scheme, query and fragment."""
    return urls.select(
        *canonicalise_url("url"),
        lit(verdict).alias("verdict"),
        lit(True).alias("exact")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Assign each (``page_id``, ``url``) row the verdict of the longest matching rule.

    A rule matches its host and all subdomains by path prefix. An ``exact`` rule matches only the
    identical host and path. Ties in length prefer the longer host, then an exact rule, then a
    blocking rule. Rules without a host or verdict are ignored, and a null path is treated as empty.
    Duplicate rows and rows with null ids are preserved, and empty input gives an empty result.

    Args:
        rules: A DataFrame of any size with the ``RULES`` schema.
        default_verdict: The verdict when no rule matches, e.g. for a null or malformed URL.
        max_filter_bytes: The maximum size of the Bloom filter. It does not affect the result.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule`` (its host and path, or null) and ``verdict``.
    """
    valid_rules = rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        _ascii_lower(col("host")).alias("rule_host"),
        coalesce("path", lit("")).alias("rule_path"),
        coalesce("exact", lit(False)).alias("exact"),
        "verdict",
    )
    bloom_filter = BlockedBloomFilter.of(
        valid_rules.select(*_KEY), max_bytes=max_filter_bytes
    )
    verdicts = valid_rules.groupBy(*_KEY).agg(F.max("verdict").alias("verdict"))
    broadcastable_verdicts = pinned_if_small(verdicts)

    urls = pages.select(struct("page_id", *canonicalise_url("url")).alias("page"))
    rule = concat("rule_host", "rule_path").alias("rule")
    precedence = struct(length(rule), length("rule_host"), "exact", "verdict", rule)
    best_matches = (
        bloom_filter.possible_members(_generate_lookup_keys(urls, valid_rules))
        .join(
            (
                verdicts.hint("shuffle_hash")
                if broadcastable_verdicts is None
                else broadcast(broadcastable_verdicts)
            ),
            _KEY,
        )
        .groupBy("page")
        .agg(F.max(precedence).alias("winner"))
    )
    return urls.join(best_matches, "page", "left").select(
        "page.*",
        "winner.rule",
        coalesce("winner.verdict", lit(default_verdict)).alias("verdict"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _generate_lookup_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each page into its exact key and domain/path-prefix keys of lengths used by rules."""
    host_lengths, path_lengths = (
        lit(sorted(lengths)).cast("array<int>")
        for lengths in rules.filter(~col("exact"))
        .agg(collect_set(length("rule_host")), collect_set(length("rule_path")))
        .first()
    )
    host = col("page.host")
    path = col("page.path")
    dotted_host = concat(lit("."), host)
    domain_lengths = F.filter(
        host_lengths,
        lambda n: (n <= length(host)) & right(dotted_host, n + 1).startswith("."),
    )
    prefix_lengths = F.filter(path_lengths, lambda n: n <= length(path))

    def build_key(*values: Column) -> Column:
        return struct(*(value.alias(name) for name, value in zip(_KEY, values)))

    def build_prefix_keys(domain_length: Column) -> Column:
        return transform(
            prefix_lengths,
            lambda n: build_key(right(host, domain_length), left(path, n), lit(False)),
        )

    keys = array_append(
        flatten(transform(domain_lengths, build_prefix_keys)),
        build_key(host, path, lit(True)),
    )
    return urls.select("page", inline(keys))
