"""Simple DuckDB reference implementations of the corpus queries that have an exact result."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_LETTER_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_LETTER_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_LETTER_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda n: array_to_string(words[n : n + width - 1], ' ')
    )) AS phrase
    FROM items WHERE width > 0
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first, unnest(list_transform(
        range(1, len(words) - width + 2), lambda n: array_to_string(words[n : n + width - 1], ' ')
    )) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS place
    FROM phrases JOIN windows USING (phrase)
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(length(text), 0) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY squeezed ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY squeezed) AS group_size,
    doc_id = keep_id AS kept,
    sha256(squeezed) AS text_sha256
FROM texts
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, least(len(words), greatest(len(words) - 4, 1)) + 1),
        lambda n: array_to_string(words[n : n + 4], ' ')
    )) AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM members a JOIN members b USING (shingle)
    GROUP BY here, there, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, there FROM reached JOIN links ON node = here
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM (SELECT doc_id, min(node) AS component_id FROM reached GROUP BY doc_id)
JOIN sets USING (doc_id)
"""

SOURCE_DIVERGENCE = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
uses AS (SELECT row, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT row) >= 10),
groups AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, count(row)::HUGEINT AS n
    FROM groups JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // (sum(n + 2) OVER own) AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 2)
            // (sum(n) OVER (PARTITION BY lang) + 2 * count(*) OVER own) AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
),
distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT lang, a.source, b.source AS item FROM groups a JOIN groups b USING (lang))
    LEFT JOIN distances USING (lang, source, item) WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
verdicts AS (
    SELECT doc_id, part, list_filter([
        if(len(words) < 50, 'A', NULL),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', NULL),
        if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
    ], lambda name: name IS NOT NULL) AS failed
    FROM texts
),
steps AS (
    SELECT filter_order, unnest(range(1, 6))::INT AS step FROM orders WHERE len(filter_order) = 5
),
fates AS (
    SELECT *, list_contains(failed, filter_order[step]) AS fails,
        coalesce(list_min(list_transform(failed, lambda own: instr(filter_order, own))), 6) AS exit
    FROM verdicts LEFT JOIN labels USING (doc_id), steps
)
SELECT part, filter_order, step,
    count(*) FILTER (exit > step) AS kept,
    count(*) FILTER (exit = step) AS removed,
    count(*) FILTER (fails AND exit < step) AS redundant,
    count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
    count(*) FILTER (exit = step AND quality = 1) AS good_lost,
    count(*) FILTER (exit = step AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step
"""
