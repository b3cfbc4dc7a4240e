"""The fixed columns of the corpus reports in plain DuckDB SQL, by the most direct method. Tests compare the two."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

LICENSE_PHRASES = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
followed AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER later AS two, lead(word, 2) OVER later AS third
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), phrases AS (
    SELECT doc_id, place, CASE
        WHEN two = 'cc by' THEN 'cc-by'
        WHEN two = 'general public' AND third = 'license' THEN 'gpl'
        WHEN two = 'all rights' AND third = 'reserved' THEN 'reserved' END AS label
    FROM followed
), found AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM phrases WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
"""

CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM (SELECT *, least(len(words), 13) AS width FROM items WHERE len(words) > 0)
), placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
followed AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        AS ahead
    FROM placed
), runs AS (
    SELECT doc_id, place, array_to_string(ahead[1:width], ' ') AS phrase
    FROM followed JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ahead)
), hit AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM runs JOIN windows USING (phrase)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
