"""DuckDB reference queries for the text jobs that can be expressed in SQL."""

_LOWERCASE_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DUPLICATE_GROUPS = f"""
WITH hashed AS (
    SELECT doc_id, sha256({_LOWERCASE_SQL.format("coalesce(text, '')")}) AS text_sha256 FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""

_TRIMMED_LINE_SQL = (
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

REPEATED_LINE_REMOVAL = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split
), keyed AS (
    SELECT *, {_LOWERCASE_SQL.format(_TRIMMED_LINE_SQL)} AS key FROM lines
), common AS (
    SELECT key, max(doc_id) AS holder
    FROM keyed
    WHERE length(key) >= 40
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT doc_id, line, number, coalesce(holder <> doc_id, false) AS is_dropped
    FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

RESEMBLING_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_SQL.format("text")}, {_WORD_PATTERN}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[n], words[n + 1], words[n + 2], words[n + 3])
        FOR n IN generate_series(1, greatest(len(words) - 3, 1))
    ]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

_TERM_PATTERN = r"'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'"
_TERMS_SQL = f"unnest(regexp_extract_all({_LOWERCASE_SQL.format('text')}, {_TERM_PATTERN})) AS term"

BENCHMARK_MATCHES = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} FROM documents) GROUP BY ALL
), totals AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings
), weighted AS (
    SELECT doc_id, term, tf,
        floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS w,
        10 + 90 * sum(tf) OVER (PARTITION BY doc_id) * n_docs // n_terms AS m
    FROM postings, totals
), scores AS (
    SELECT item_id, doc_id, sum(w::BIGINT * (1000000000 * tf // (1000 * tf + 8 * m))) AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} FROM benchmark) JOIN weighted USING (term)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score::BIGINT AS score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""
