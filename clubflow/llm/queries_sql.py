"""The exact parts of the text queries' results, in DuckDB's SQL. The tests compare the two."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_WHITESPACE_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_WORD_PATTERN}) AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM texts WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.n + b.n - common)),
    reached AS (
        SELECT doc_id, doc_id AS target FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
    SELECT doc_id, n AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_HITS = f"""
    WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words FROM documents),
    items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words FROM benchmark),
    windows AS (
        SELECT item_id, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
        FROM items WHERE len(words) > 0),
    runs AS (
        SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
               unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
        FROM texts, (SELECT DISTINCT len(run) AS n FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS found
        FROM (SELECT doc_id, item_id, unnest(range(start, start + len(run))) AS place
              FROM runs JOIN windows USING (run))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
           coalesce(len(found), 0) AS n_items,
           sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
           found IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
"""

BASE_QUALITY_MEASURES = f"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_NON_WHITESPACE_WORD_PATTERN}) AS words,
               [line FOR line IN string_split(whole, chr(10))
                IF regexp_matches(line, {_NON_WHITESPACE_WORD_PATTERN})] AS lines
        FROM documents),
    runs AS (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
               unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS run
        FROM texts),
    repeated AS (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
    repeats AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)
"""

ARCHIVED_PAGES = """
    SELECT page_id, strlen(payload) AS payload_bytes,
           if(page_id = response_id, 'response', 'revisit') AS record_type,
           nullif(response_id, page_id) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload,
                 max(page_id) OVER (PARTITION BY payload) AS response_id
          FROM pages)
"""
