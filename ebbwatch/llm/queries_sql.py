"""DuckDB SQL equivalents of some `ebbwatch.llm.queries` jobs, without sketches or indexes."""

_LETTERS_AND_DIGITS = r"regexp_extract_all(lower(text), '[\pL\pM\pN]+')"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_SPACED_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{_ALPHABET.upper()}', '{_ALPHABET}'), '[^\x20\x09-\x0D]+')"""


def _shingles_sql(width: str) -> str:
    starts = f"range(1, len(words) - {width} + 2)"
    return f"list_distinct([array_to_string(words[i : i + {width} - 1], ' ') FOR i IN {starts}])"


BENCHMARK_CONTAMINATION = f"""
    WITH items AS (
        SELECT *, least(len(words), 5) AS width, {_shingles_sql("width")} AS shingles
        FROM (SELECT DISTINCT item_id, {_LETTERS_AND_DIGITS} AS words FROM benchmark)
        WHERE len(words) >= 3),
    present AS (
        SELECT doc_id, unnest({_shingles_sql("width")}) AS shingle
        FROM (SELECT doc_id, {_LETTERS_AND_DIGITS} AS words,
                     unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM documents)),
    matches AS (
        SELECT doc_id, count(*) / size AS containment
        FROM present JOIN (SELECT item_id, words, len(shingles) AS size, unnest(shingles) AS shingle
                           FROM items) USING (shingle)
        GROUP BY doc_id, item_id, words, size HAVING 5 * count(*) >= 4 * size)
    SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
           coalesce(max(containment), 0) AS containment
    FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, if(len(words) = 0, [], {_shingles_sql("least(len(words), 4)")}) AS shingles
        FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT one.doc_id AS here, other.doc_id AS there
        FROM members one JOIN members other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS here FROM sets
        UNION SELECT doc_id, there FROM reach JOIN links USING (here))
    SELECT doc_id, len(shingles) AS n_shingles, min(here) AS component_id,
           count(*) AS component_size
    FROM sets JOIN reach USING (doc_id) GROUP BY ALL"""

TEXTS_WITHOUT_BOILERPLATE = r"""
    WITH lines AS (
        SELECT *, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS content
        FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
              FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))),
    marked AS (
        SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS goes
        FROM lines)
    SELECT doc_id, (count(*) FILTER (goes))::INT AS removed_lines,
           if(count(line) > 0,
              coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''),
              NULL) AS text
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""
