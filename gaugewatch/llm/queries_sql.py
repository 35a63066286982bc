"""DuckDB reference queries for the corpus query results that can be expressed in plain SQL."""

EXACT_COPIES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY n_code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = keep_id AS kept,
       sha256(bare) AS text_sha256
FROM normalised
"""

_LOWERED = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

# Covers only the columns derived from exact phrase matches.
LICENSE_LABELS = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), marked AS (
    SELECT doc_id, len(words) AS n_words,
           [CASE WHEN words[i + 1:i + 2] = ['cc', 'by'] THEN 'cc-by'
                 WHEN words[i + 1:i + 3] = ['general', 'public', 'license'] THEN 'gpl'
                 WHEN words[i + 1:i + 3] = ['all', 'rights', 'reserved'] THEN 'reserved'
            END FOR i IN range(len(words))] AS marks
    FROM split
), placed AS (
    SELECT *, [i FOR i IN range(n_words) IF marks[i + 1] IS NOT NULL] AS places FROM marked
)
SELECT doc_id, n_words, len(places) AS n_base,
       list_min(places) AS first_word, list_max(places) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(marks)), ','), '') AS base_labels
FROM placed
"""

NEAR_COPY_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i + 1:i + 4], ' ')
        FOR i IN range(greatest(len(words) - 3, least(len(words), 1)))
    ]) AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM sets
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(reached_id) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""
