"""Brute-force DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Transitive closure: pairs each id in `nodes` with every reachable id. Requires `links` (id, other) in both directions.
_REACHABILITY_CTE = """
reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)"""

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b USING (label)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),{_REACHABILITY_CTE}
SELECT id AS vec_id,
       (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links,
       min(other) AS component_id,
       id = min(other) AS kept
FROM reach GROUP BY id
"""

JACCARD_CLASSES = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id AS id, list_distinct([array_to_string(w[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(w) - 4, least(len(w), 1)))]) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_SQL)} AS w FROM documents)
),
nodes AS (SELECT id, len(shingles) AS size FROM sets),
tokens AS MATERIALIZED (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM tokens a JOIN tokens b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),{_REACHABILITY_CTE}
SELECT id AS doc_id, size AS n_shingles, min(other) AS component_id
FROM reach JOIN nodes USING (id) GROUP BY id, size
"""

TEXT_STATISTICS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS w,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
repeats AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(generate_series(1, len(w) - 7)) AS start,
                 unnest([array_to_string(w[i:i + 7], ' ') FOR i IN generate_series(1, len(w) - 7)]) AS words
          FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(generate_series(start, start + 7)) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

NAMED_LICENSES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce({_LOWERCASE_SQL}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
),
places AS (
    SELECT doc_id, place - 1 AS place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER reading = 'license' THEN word
                WHEN [word, lead(word) OVER reading, lead(word, 2) OVER reading]
                     = ['general', 'public', 'license'] THEN 'gpl' END AS label
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY doc_id
"""
