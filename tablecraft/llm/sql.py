"""Brute-force DuckDB reference queries for the corpus jobs, run against views named after the input tables."""


def _tokenize_sql(table: str, key: str, pattern: str, lower_case: bool = True) -> str:
    text_expr = "coalesce(text, '')"
    if lower_case:
        text_expr = f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"SELECT {key}, regexp_extract_all({text_expr}, '{pattern}') AS words FROM {table}"


_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS original
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads"""

BENCHMARK_OVERLAP = f"""
WITH docs AS ({_tokenize_sql("documents", "doc_id", _ALPHANUMERIC_PATTERN)}),
items AS ({_tokenize_sql("benchmark", "item_id", _ALPHANUMERIC_PATTERN)}),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items WHERE len(words) > 0),
places AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word_no
    FROM places JOIN windows USING (passage)),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

EXACT_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector) AS score
    FROM usable AS query JOIN usable AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20"""

LICENSE_PHRASES = f"""
WITH docs AS ({_tokenize_sql("documents", "doc_id", _ALPHANUMERIC_PATTERN)}),
phrases(phrase, label) AS (
    VALUES ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'), ('cc by nc', 'cc-by-nc')),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest([array_to_string(words[i + 1:i + 4], ' ') || ' ' FOR i IN range(len(words))]) AS ahead
    FROM docs),
found AS (SELECT doc_id, start, label FROM places JOIN phrases ON starts_with(ahead, phrase || ' '))
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN found USING (doc_id) GROUP BY ALL"""


def _shingle_components_sql(min_jaccard_pct: int) -> str:
    return f"""
WITH RECURSIVE docs AS ({_tokenize_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN)}),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]
    ) AS shingles FROM docs),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= {min_jaccard_pct} * (one.size + other.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, target FROM reached JOIN links ON other = source)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""


NEAR_DUPLICATE_GROUPS = _shingle_components_sql(75)

MINHASH_DUPLICATES = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_shingle_components_sql(85)})"
)

REPEATED_PASSAGES = f"""
WITH docs AS ({_tokenize_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN, lower_case=False)}),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
           unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM docs),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
removed AS (SELECT doc_id, unnest(range(start, start + 35)) AS word_no FROM repeated),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS word_no FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY word_no) AS kept_words
    FROM numbered ANTI JOIN removed USING (doc_id, word_no) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_words, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""
