"""Brute-force DuckDB SQL reference implementations of three corpus queries."""

from statlas.llm.license_templates import TEMPLATES

_LOWERCASE_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_TEMPLATE_ROWS = ", ".join(
    f"('{label}', '{text}', {verbatim})" for label, text, verbatim in TEMPLATES
)

LICENSE_SCAN = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
templates AS (SELECT label, verbatim, {_WORDS_EXPR} AS phrase FROM (VALUES {_TEMPLATE_ROWS}) AS t(label, text, verbatim)),
named AS (
    SELECT doc_id, label, unnest([p FOR p IN range(len(words)) IF words[p + 1 : p + len(phrase)] = phrase]) AS place
    FROM texts, templates
    WHERE verbatim
),
blocks AS (SELECT doc_id, unnest([words[p + 1 : p + 64] FOR p IN range(0, len(words), 32)]) AS block FROM texts),
compared AS (
    SELECT doc_id, label, len(list_intersect(block, phrase)) AS shared, len(list_distinct(phrase)) AS size
    FROM blocks, templates
    WHERE NOT verbatim
),
matches AS (
    SELECT doc_id, label, place, 1.0::DOUBLE AS containment FROM named
    UNION ALL
    SELECT doc_id, label, NULL, shared / size FROM compared WHERE 100 * shared >= 80 * size
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (place IS NOT NULL), '') AS base_labels,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
    coalesce(max(containment), 0) AS score
FROM texts LEFT JOIN matches USING (doc_id)
GROUP BY doc_id, len(words)
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS_EXPR} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 10) AS width,
        unnest([words[p + 1 : p + 10] FOR p IN range(greatest(len(words) - 9, 1))]) AS run
    FROM items
    WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        unnest([words[p + 1 : p + width] FOR p IN range(len(words))]) AS run
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hits AS (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM runs JOIN windows USING (run))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, len(words)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_EXPR}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([concat_ws(' ', words[p], words[p + 1]) FOR p IN range(1, greatest(len(words), 2))]) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM pairs JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
),
reached(doc_id, relative) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = relative
)
SELECT doc_id, n_shingles, min(relative) AS component_id, doc_id = min(relative) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
