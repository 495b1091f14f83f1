"""DuckDB reference queries over a ``documents`` view, covering the corpus job outputs that SQL can express."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_WORDS = f"regexp_extract_all(coalesce(text, ''), {_WORD})"
_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_WORDS = f"regexp_extract_all({_LOWER_TEXT}, {_WORD})"

BASE_REPETITION_SQL = f"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
               [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD})] AS lines
        FROM documents
    ), windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
               unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS three
        FROM split
    ), repeated AS (
        SELECT doc_id, count(DISTINCT place + shift) AS n
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) shifts(shift)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN repeated USING (doc_id)
"""

NEAR_DUPLICATE_CLUSTERS_SQL = f"""
    WITH RECURSIVE sets AS MATERIALIZED (
        SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
            [array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
        ) END AS shingles
        FROM (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents)
    ), postings AS MATERIALIZED (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

SOURCE_SIZES_SQL = f"""
    SELECT doc_id, len({_WORDS}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM documents
"""
