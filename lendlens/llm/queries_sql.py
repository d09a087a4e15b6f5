"""Independent DuckDB reference implementations of the corpus queries expressible in SQL."""

from lendlens.llm.queries import SITE_RULES
from lendlens.llm.url_filter import DEFAULT_VOCABULARY

_A_TO_Z = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = rf"""
WITH rules(verdict, site, prefix) AS (
    VALUES {", ".join(str(tuple(rule)) for rule in SITE_RULES)}
), parsed AS (
    SELECT page_id, translate(regexp_extract(address, '://([^/?#]*)', 1), {_A_TO_Z}) AS host,
        regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract_all(lower(url_decode(address)), '\pL+') AS words,
        list_sort(list_intersect(words, {list(DEFAULT_VOCABULARY.strict)})) AS strict_terms,
        list_sort(list_intersect(words, {list(DEFAULT_VOCABULARY.soft)})) AS soft_terms
    FROM (SELECT page_id, coalesce(url, '') AS address FROM pages)
), weighed AS (
    SELECT *, coalesce(list_sum(list_transform(
        soft_terms, lambda term: (MAP {DEFAULT_VOCABULARY.soft})[term])), 0)::DOUBLE AS soft_weight
    FROM parsed
)
SELECT page_id, host, path, site || prefix AS rule,
    coalesce(verdict, if(
        len(strict_terms) > 0 OR len(soft_terms) >= 2 AND soft_weight >= 1, 'block', 'allow'
    )) AS verdict,
    strict_terms, soft_terms, soft_weight
FROM weighed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""

BENCHMARK_OVERLAP = rf"""
WITH texts AS (
    SELECT false AS is_item, doc_id::VARCHAR AS id, text FROM documents
    UNION SELECT true, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT is_item, id, row_number() OVER (ORDER BY is_item, id, text) AS text_number,
        regexp_extract_all(
            translate(coalesce(text, ''), {_A_TO_Z}),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, text_number, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id AS item_id, i.text_number, d.start, d.width, d.start - i.start AS shift
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item
), chains AS (
    SELECT *,
        start - row_number() OVER (PARTITION BY id, text_number, shift ORDER BY start) AS chain
    FROM hits
), matches AS (
    SELECT id, item_id, min(start) AS start, count(*) + width - 1 AS length
    FROM chains GROUP BY id, item_id, text_number, shift, chain, width
), found AS (
    SELECT id, len(list_distinct(flatten(list(range(start, start + length))))) AS n_hit,
        list_sort(list_distinct(list(item_id))) AS items, max(length) AS longest
    FROM matches GROUP BY id
)
SELECT id::BIGINT AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
"""

REPEATED_PASSAGES = """
WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), pieces AS (
    SELECT doc_id, base, least(n_bytes - base, 100) AS size,
        substr(digits, 2 * base + 1, 400) AS piece
    FROM (SELECT *, unnest(range(0, n_bytes, 100)) AS base FROM texts)
), windows AS (
    SELECT doc_id, base + step AS place, substr(piece, 2 * step + 1, 200) AS passage
    FROM (SELECT *, unnest(range(size)) AS step FROM pieces)
), repeats AS (
    SELECT doc_id, place, passage[1:2] AS byte, strlen(passage) = 200
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), bytes AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS goes
    FROM repeats
), edges AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM bytes
), cuts AS (
    SELECT doc_id, count(*) FILTER (goes) AS n_removed, count(*) FILTER (opens) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT goes) AS kept
    FROM edges GROUP BY doc_id
)
SELECT doc_id, n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
    sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN cuts USING (doc_id)
"""

COMMON_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        {_A_TO_Z}) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
        AND doc_id < max(doc_id) OVER same AS goes
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
