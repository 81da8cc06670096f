"""Brute-force DuckDB reference SQL giving the expected results of some corpus queries.

The queries assume ``doc_id`` is unique and not null.
"""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WORD = r"'[^\x20\x09-\x0D]+'"


def _ngrams_sql(words: str, width: int, min_ngrams: str = "0") -> str:
    """Build SQL listing ``(start, phrase)`` for each ``width``-gram of the list ``words``."""
    return f"""list_transform(
        range(1, greatest(len({words}) - {width - 1}, {min_ngrams}) + 1),
        lambda i: {{'start': i, 'phrase': array_to_string({words}[i:i + {width - 1}], chr(10))}})"""


BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_TERMS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_TERMS} AS words FROM benchmark),
item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest({_ngrams_sql("words", 10, "least(len(words), 1)")}, recursive := true)
    FROM items),
doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest(list_transform(range(1, len(words) - width + 2),
               lambda i: array_to_string(words[i:i + width - 1], chr(10)))) AS phrase
    FROM docs, (SELECT DISTINCT width FROM item_windows)),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(d.start, d.start + width)) AS word
    FROM doc_windows d JOIN item_windows USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

HOST_QUALITY_SQL = f"""
WITH docs AS (
    SELECT doc_id, source, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, {_WORD})) AS lines
    FROM documents),
windows AS (SELECT doc_id, unnest({_ngrams_sql("words", 8)}, recursive := true) FROM docs),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS word FROM repeated) GROUP BY doc_id),
judged AS (
    SELECT doc_id, source, len(words) AS n_words, n_symbols,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * word_chars
                       OR 100 * n_dup_lines > 30 * len(lines) AS rule_failed
    FROM docs LEFT JOIN repeats USING (doc_id)),
hosts AS (
    SELECT source, count(*) AS n, count_if(rule_failed) AS failed
    FROM judged WHERE source IS NOT NULL GROUP BY source),
moments AS (
    SELECT avg(failed / n) AS mean, var_samp(failed / n) AS spread, avg(1 / n) AS noise FROM hosts),
prior AS (
    SELECT mean, (spread / (mean * (1 - mean)) - noise) / (1 - noise) AS correlation,
           CASE WHEN spread IS NULL OR mean IN (0, 1) OR noise = 1 THEN 2
                WHEN correlation <= 0 THEN 1000
                ELSE least(greatest(1 / correlation - 1, 2), 1000) END AS strength
    FROM moments),
rates AS (
    SELECT source, (failed + mean * strength) / (n + strength) AS host_failure_rate
    FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate, 0) <= 0.5 AS kept,
       rule_failed, host_failure_rate
FROM judged LEFT JOIN rates USING (source)
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM documents),
filled AS (
    SELECT doc_id, line_no, row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS place,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')),
windows AS (
    SELECT doc_id, place, [content, lead(content) OVER w, lead(content, 2) OVER w] AS passage
    FROM filled WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
later AS (
    FROM windows WHERE passage[3] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
covered AS (
    SELECT doc_id, line_no, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS span
    FROM filled
    SEMI JOIN (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM later)
        USING (doc_id, place)),
spans AS (
    SELECT doc_id, min(line_no) AS low, max(line_no) AS high FROM covered GROUP BY doc_id, span),
edited AS (
    SELECT l.doc_id, count(*) AS n, count(low) AS removed, count(DISTINCT low) AS n_spans,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (low IS NULL), '') AS kept
    FROM lines l LEFT JOIN spans s ON l.doc_id = s.doc_id AND line_no BETWEEN low AND high
    GROUP BY l.doc_id)
SELECT doc_id, coalesce(n, 0) AS n_lines, coalesce(removed, 0) AS n_removed_lines,
       coalesce(n_spans, 0) AS n_removed_spans, kept AS text
FROM documents LEFT JOIN edited USING (doc_id)
"""

NEAR_COPY_CLASSES_SQL = f"""
WITH RECURSIVE
docs AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, phrase FROM (
        SELECT doc_id, unnest({_ngrams_sql("words", 5, "least(len(words), 1)")}, recursive := true)
        FROM docs)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
    FROM shingles a JOIN shingles b USING (phrase) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT src, dst FROM common JOIN sizes a ON src = a.doc_id JOIN sizes b ON dst = b.doc_id
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, dst FROM reachable JOIN links ON other = src)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""
