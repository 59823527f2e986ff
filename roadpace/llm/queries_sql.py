"""DuckDB reference versions of the :mod:`roadpace.llm.queries` queries that are expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


URL_VERDICTS = f"""
WITH rules (rule_host, rule_path, rule_verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
urls AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(rule_verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY 1 = row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC)
"""

_WORDS_SQL = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_NGRAMS_SQL = "unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)])"

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size
    FROM benchmark
    WHERE size > 0
),
windows AS (
    SELECT item_id, size, {_NGRAMS_SQL} AS run
    FROM items
),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, {_NGRAMS_SQL} AS run
    FROM texts, (SELECT DISTINCT size FROM items)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM runs JOIN windows USING (size, run)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
