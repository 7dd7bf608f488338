"""Brute-force DuckDB SQL reference implementations of the exact corpus jobs, used in tests."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def _split_words_sql(text_expr: str) -> str:
    return rf"regexp_extract_all({text_expr}, '[^\x20\x09-\x0D]+')"


def _reachability_sql(table: str, id_column: str) -> str:
    """Build a recursive CTE that propagates smaller ids to each row along the edges in `links`."""
    return f"""reachable(id, origin) AS (
        SELECT {id_column}, {id_column} FROM {table}
        UNION SELECT other, origin FROM reachable JOIN links ON id = one WHERE origin < other
    )"""


ARCHIVED_PAGES = f"""
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string([
            '{ascii_uppercase}234567'[
                1 + (('0x' || substr(sha1(payload), 1 + n // 4 * 5, 5))::INTEGER
                    >> (15 - n % 4 * 5)) % 32
            ] FOR n IN range(32)
        ], '') AS payload_digest,
        if(page_id = earliest, 'response', 'revisit') AS record_type,
        nullif(earliest, page_id) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload,
            min(page_id) OVER (PARTITION BY coalesce(html, '')) AS earliest
        FROM pages
    )"""

REPEATED_PASSAGES = f"""
    WITH worded AS (SELECT doc_id, {_split_words_sql("coalesce(text, '')")} AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS n FROM worded),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER onward AS phrase, count(*) OVER onward AS size
        FROM placed
        WINDOW onward AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ),
    repeats AS (
        SELECT *, size = 20 AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, n) > 1
            AS repeated
        FROM windows
    ),
    covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY n ROWS 19 PRECEDING) AS goes
        FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_DOCUMENTS = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[n + 1 : n + 4], ' ')
            FOR n IN range(greatest(len(words) - 3, least(len(words), 1)))
        ]) AS shingles
        FROM (SELECT doc_id, {_split_words_sql(_LOWERCASE_TEXT)} AS words FROM documents)
    ),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    {_reachability_sql("documents", "doc_id")}
    SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id,
        component_id = doc_id AS kept
    FROM sets JOIN reachable ON id = doc_id GROUP BY doc_id, n_shingles"""

EXACT_DUPLICATE_DOCUMENTS = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        keep_id = doc_id AS kept, sha256(folded) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS folded FROM documents)
    WINDOW copies AS (PARTITION BY folded)"""
