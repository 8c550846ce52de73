"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    texts AS (SELECT doc_id, {_WORDS.format(text=_ASCII_LOWER)} AS words FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM placed QUALIFY place <= greatest(n_words - 4, 0)),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS partner
        FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT partner, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(origin) AS component_id,
        doc_id = component_id AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n_shingles FROM sized) USING (doc_id)
    GROUP BY doc_id, n_shingles"""

REPEATED_PASSAGE_REMOVAL = f"""
    WITH texts AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
        FROM placed),
    judged AS (
        SELECT *, place + 20 <= n_words
            AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
        FROM windows),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
        FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS levels
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.levels, c.levels)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
    QUALIFY rank <= 20"""
