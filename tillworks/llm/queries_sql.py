"""Brute-force DuckDB SQL reference queries for three corpus jobs, enumerating and comparing all n-grams."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _tokenize_sql(table: str, id_col: str, text_expr: str, pattern: str) -> str:
    return f"""(
    SELECT {id_col}, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT {id_col}, regexp_extract_all({text_expr}, {pattern}) AS words FROM {table})
)"""


def _ngram_window_sql(id_col: str, size: int) -> str:
    return f"list(word) OVER (PARTITION BY {id_col} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING)"


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS {_tokenize_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _NON_SPACE)},
shingles AS (
    SELECT DISTINCT doc_id, {_ngram_window_sql("doc_id", 5)} AS shingle FROM words QUALIFY len(shingle) = least(5, n_words)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS n_members
FROM sizes JOIN reach USING (doc_id)
GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = f"""
WITH words AS {_tokenize_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC)},
item_words AS {_tokenize_sql("benchmark", "item_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC)},
windows AS (
    SELECT item_id, {_ngram_window_sql("item_id", 10)} AS passage FROM item_words QUALIFY len(passage) = least(10, n_words)
),
passages AS (
    SELECT doc_id, place, ahead[1:size] AS passage
    FROM (SELECT doc_id, place, {_ngram_window_sql("doc_id", 10)} AS ahead FROM words)
    JOIN (SELECT DISTINCT len(passage) AS size FROM windows) ON size <= len(ahead)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS place
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, n_words FROM words) USING (doc_id) LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH words AS {_tokenize_sql("documents", "doc_id", "text", _NON_SPACE)},
judged AS (
    SELECT doc_id, place, word, len(passage) = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM (SELECT *, {_ngram_window_sql("doc_id", 13)} AS passage FROM words)
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
