"""Reference implementations in DuckDB SQL for the corpus queries that have exact results."""

_NORMALISED_TEXT_SQL = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

EXACT_DEDUP = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC) = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_NORMALISED_TEXT_SQL} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

LINE_DEDUP = rf"""
WITH lines AS (
    SELECT doc_id, unnest(own) AS line, generate_subscripts(own, 1) AS position,
           regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS own,
               string_split({_NORMALISED_TEXT_SQL}, chr(10)) AS lowered
        FROM documents
    )
), owners AS (
    SELECT key, max(doc_id) AS owner
    FROM lines
    WHERE length(key) >= 40
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (owner <> doc_id) AS n_dropped,
       sha256(coalesce(
           string_agg(line, chr(10) ORDER BY position) FILTER (coalesce(owner = doc_id, true)), ''
       )) AS kept_sha256
FROM lines LEFT JOIN owners USING (key)
GROUP BY doc_id
"""

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
               array_to_string(words[start + 1 : start + 5], ' ')
               FOR start IN range(greatest(len(words) - 4, least(len(words), 1)))
           ]) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all({_NORMALISED_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM postings AS own JOIN postings AS other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 75 * (own.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
"""
